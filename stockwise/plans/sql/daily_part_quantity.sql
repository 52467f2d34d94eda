SELECT part_id, sale_date, CAST(sum(quantity) AS DECIMAL(22, 2)) AS quantity, count(*) AS sale_lines
FROM window_sales
GROUP BY part_id, sale_date
