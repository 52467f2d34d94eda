bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM window_sales),
days AS (
    SELECT CAST(d AS DATE) AS calendar_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) g(d)
    WHERE lo IS NOT NULL
)
SELECT
    calendar_date,
    CAST(calendar_date - (SELECT lo FROM bounds) + 1 AS INTEGER) AS day_number,
    calendar_date IN (SELECT sale_date FROM window_sales) AS has_sales
FROM days
