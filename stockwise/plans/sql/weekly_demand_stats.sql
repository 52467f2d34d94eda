wk AS (SELECT part_id, CAST(date_trunc('week', sale_date) AS DATE) AS week, quantity FROM window_sales),
bounds AS (SELECT min(week) AS lo, max(week) AS hi FROM wk),
weeks AS (SELECT CAST(d AS DATE) AS week FROM bounds, generate_series(lo, hi, INTERVAL 7 DAY) g(d)),
sold AS (SELECT DISTINCT part_id FROM wk),
per AS (SELECT part_id, week, sum(quantity) AS q FROM wk GROUP BY ALL),
dense AS (
    SELECT s.part_id, CAST(coalesce(per.q, 0) AS DOUBLE) AS q
    FROM sold s CROSS JOIN weeks w LEFT JOIN per ON per.part_id = s.part_id AND per.week = w.week
)
SELECT part_id, CAST(count(*) AS INTEGER) AS weeks, avg(q) AS weekly_mean, coalesce(stddev_samp(q), 0) AS weekly_stddev
FROM dense GROUP BY part_id
