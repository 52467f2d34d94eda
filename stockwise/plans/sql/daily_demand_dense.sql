bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM window_sales),
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
sold AS (SELECT DISTINCT part_id FROM window_sales),
daily AS (SELECT part_id, sale_date, sum(quantity) AS q FROM window_sales GROUP BY part_id, sale_date)
SELECT s.part_id, d.calendar_date, CAST(coalesce(q, 0) AS DECIMAL(22, 2)) AS quantity
FROM sold s CROSS JOIN days d
LEFT JOIN daily ON daily.part_id = s.part_id AND daily.sale_date = d.calendar_date
