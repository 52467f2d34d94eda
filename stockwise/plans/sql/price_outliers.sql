ranked AS (
    SELECT part_id, unit_price,
           row_number() OVER (PARTITION BY part_id ORDER BY unit_price) AS rn,
           count(*) OVER (PARTITION BY part_id) AS n
    FROM sales
),
med AS (SELECT part_id, min(unit_price) AS median_price FROM ranked WHERE rn * 2 >= n GROUP BY part_id)
SELECT s.sale_id, s.batch_id, s.line_no, s.part_id, s.unit_price, m.median_price,
       CAST(s.unit_price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio
FROM sales s JOIN med m USING (part_id)
WHERE m.median_price > 0 AND s.unit_price > 10 * m.median_price
