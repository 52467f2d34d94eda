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
),
totals AS (
    SELECT part_id, sum(quantity) AS total_quantity, sum(line_total) AS total_value, count(*) AS sale_lines
    FROM window_sales GROUP BY part_id
),
ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY total_value DESC, part_id) AS revenue_rank,
        sum(total_value) OVER (ORDER BY total_value DESC, part_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(total_value) OVER () AS t
    FROM totals
),
classified AS (
    SELECT *,
        CASE
            WHEN t > 0 AND running * 100 <= t * 80 THEN 'A'
            WHEN t > 0 AND running * 100 <= t * 95 THEN 'B'
            WHEN t < 0 AND running * 100 >= t * 80 THEN 'A'
            WHEN t < 0 AND running * 100 >= t * 95 THEN 'B'
            ELSE 'C'
        END AS abc_class
    FROM ranked
)
SELECT c.part_id, c.abc_class,
    CASE WHEN s.daily_mean > 0 THEN s.daily_stddev / s.daily_mean END AS cv,
    CASE WHEN s.daily_mean > 0 AND s.daily_stddev / s.daily_mean <= 0.5 THEN 'X'
         WHEN s.daily_mean > 0 AND s.daily_stddev / s.daily_mean <= 1.0 THEN 'Y'
         ELSE 'Z' END AS xyz_class
FROM classified c JOIN stats s USING (part_id)
