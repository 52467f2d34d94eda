SELECT part_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       CASE WHEN sum(quantity) <> 0 THEN CAST(sum(line_total) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS avg_price,
       count(*) AS sale_lines
FROM sales GROUP BY ALL
