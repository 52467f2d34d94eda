bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM window_sales),
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
sold AS (SELECT DISTINCT part_id FROM window_sales),
daily AS (SELECT part_id, sale_date, sum(quantity) AS q FROM window_sales GROUP BY part_id, sale_date),
dense AS (
    SELECT s.part_id, d.calendar_date, CAST(coalesce(q, 0) AS DOUBLE) AS q
    FROM sold s CROSS JOIN days d
    LEFT JOIN daily ON daily.part_id = s.part_id AND daily.sale_date = d.calendar_date
),
stats AS (
    SELECT part_id, count(*) AS n, avg(q) AS daily_mean, coalesce(stddev_samp(q), 0) AS daily_stddev
    FROM dense GROUP BY part_id
)
SELECT s.part_id, CAST(s.n AS INTEGER) AS calendar_days,
       CAST(count(DISTINCT w.sale_date) AS INTEGER) AS sale_days,
       1 - count(DISTINCT w.sale_date) / s.n AS zero_day_share,
       s.n / count(DISTINCT w.sale_date) AS mean_interval
FROM stats s JOIN window_sales w USING (part_id)
GROUP BY s.part_id, s.n
