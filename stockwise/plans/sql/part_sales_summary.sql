SELECT part_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date, count(*) AS sale_lines,
       count(DISTINCT sale_date) AS sale_days, CAST(sum(quantity) AS DECIMAL(22, 2)) AS total_quantity,
       CAST(sum(line_total) AS DECIMAL(22, 2)) AS total_value
FROM sales GROUP BY part_id
