SELECT order_ref, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS lines,
       count(DISTINCT part_id) AS parts, CAST(sum(quantity) AS DECIMAL(22, 2)) AS quantity,
       CAST(sum(line_total) AS DECIMAL(22, 2)) AS revenue
FROM sales WHERE order_ref IS NOT NULL GROUP BY order_ref
