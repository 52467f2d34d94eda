SELECT part_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(sum(quantity) AS DECIMAL(22, 2)) AS quantity, CAST(sum(line_total) AS DECIMAL(22, 2)) AS revenue,
       count(*) AS sale_lines
FROM sales GROUP BY ALL
