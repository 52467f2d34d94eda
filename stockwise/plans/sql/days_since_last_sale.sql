last AS (SELECT part_id, max(sale_date) AS last_sale_date FROM sales, params WHERE sale_date <= params.as_of GROUP BY part_id)
SELECT p.part_id, l.last_sale_date, CAST((SELECT as_of FROM params) - l.last_sale_date AS INTEGER) AS days_since
FROM parts p LEFT JOIN last l USING (part_id)
