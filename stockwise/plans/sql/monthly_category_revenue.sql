SELECT p.category, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       CAST(sum(s.line_total) AS DECIMAL(22, 2)) AS revenue, CAST(sum(s.quantity) AS DECIMAL(22, 2)) AS quantity,
       count(*) AS sale_lines, count(DISTINCT s.part_id) AS parts
FROM sales s LEFT JOIN parts p USING (part_id)
GROUP BY ALL
