bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM window_sales),
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
sold AS (SELECT DISTINCT part_id FROM window_sales),
daily AS (SELECT part_id, sale_date, sum(quantity) AS q, count(*) AS n FROM window_sales GROUP BY ALL),
dense AS (
    SELECT s.part_id, d.calendar_date, coalesce(q, 0) AS q, coalesce(n, 0) AS n
    FROM sold s CROSS JOIN days d
    LEFT JOIN daily ON daily.part_id = s.part_id AND daily.sale_date = d.calendar_date
)
SELECT part_id, calendar_date,
    CAST(sum(q) OVER w AS DECIMAL(22, 2)) AS qty_28d,
    CAST(sum(n) OVER w AS BIGINT) AS sale_lines_28d
FROM dense
WINDOW w AS (PARTITION BY part_id ORDER BY calendar_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
