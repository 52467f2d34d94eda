SELECT sale_date, CAST(sum(line_total) AS DECIMAL(22, 2)) AS revenue, CAST(sum(quantity) AS DECIMAL(22, 2)) AS quantity,
       count(*) AS sale_lines, count(DISTINCT part_id) AS parts, count(DISTINCT order_ref) AS work_orders
FROM sales GROUP BY sale_date
