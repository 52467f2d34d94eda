SELECT p.category, CAST(isodow(w.sale_date) AS INTEGER) AS weekday,
       CAST(sum(w.quantity) AS DECIMAL(22, 2)) AS quantity, count(*) AS sale_lines,
       CAST(sum(w.line_total) AS DECIMAL(22, 2)) AS revenue
FROM window_sales w LEFT JOIN parts p USING (part_id)
GROUP BY ALL
