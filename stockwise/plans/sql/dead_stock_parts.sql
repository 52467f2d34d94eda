SELECT p.part_id, p.part_code, p.description,
       (SELECT max(s.sale_date) FROM sales s WHERE s.part_id = p.part_id AND s.sale_date < (SELECT cutoff FROM params)) AS last_sale_date
FROM parts p
WHERE p.active AND NOT EXISTS (SELECT 1 FROM window_sales w WHERE w.part_id = p.part_id)
