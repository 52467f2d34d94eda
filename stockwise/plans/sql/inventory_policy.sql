bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM window_sales),
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
n_days AS (SELECT count(*) AS n FROM days),
totals AS (
    SELECT part_id, sum(quantity) AS total_quantity, sum(line_total) AS total_value
    FROM window_sales GROUP BY part_id
),
daily AS (SELECT part_id, sale_date, sum(quantity) AS q FROM window_sales GROUP BY part_id, sale_date),
dense AS (
    SELECT t.part_id, CAST(coalesce(q, 0) AS DOUBLE) AS q
    FROM totals t CROSS JOIN days d
    LEFT JOIN daily ON daily.part_id = t.part_id AND daily.sale_date = d.calendar_date
),
stats AS (
    SELECT part_id, avg(q) AS daily_mean, coalesce(stddev_samp(q), 0) AS daily_stddev
    FROM dense GROUP BY part_id
),
ranked AS (
    SELECT
        *,
        sum(total_value) OVER (ORDER BY total_value DESC, part_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(total_value) OVER () AS t
    FROM totals
),
cents AS (
    SELECT *, CAST(running * 100 AS HUGEINT) AS r_c, CAST(t * 100 AS HUGEINT) AS t_c,
           CAST(total_quantity * 100 AS HUGEINT) AS q_c
    FROM ranked
),
policy AS (
    SELECT
        c.part_id, c.total_quantity, c.total_value, c.r_c, c.t_c, c.q_c, c.running, c.t,
        s.daily_mean, s.daily_stddev,
        CAST(coalesce(p.lead_time_days, 7) AS INTEGER) AS lead_days
    FROM cents c
    JOIN stats s USING (part_id)
    LEFT JOIN parts p USING (part_id)
),
unrounded AS (
    SELECT
        *,
        CASE WHEN lead_days >= 0 THEN 1.65 * daily_stddev * sqrt(lead_days) END AS ss,
        CASE WHEN lead_days >= 0 THEN daily_mean * lead_days + 1.65 * daily_stddev * sqrt(lead_days) END AS rop
    FROM policy
)
SELECT
    part_id,
    CAST(total_quantity AS DECIMAL(22, 2)) AS total_quantity,
    CAST(total_value AS DECIMAL(22, 2)) AS total_value,
    CASE WHEN t_c <> 0 THEN CAST(
        CAST(sign(r_c) * sign(t_c) * ((2 * abs(r_c) * 10000 + abs(t_c)) // (2 * abs(t_c))) AS DECIMAL(20, 0))
        * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(5, 2)) END AS cumulative_pct,
    CASE
        WHEN t > 0 AND running * 100 <= t * 80 THEN 'A'
        WHEN t > 0 AND running * 100 <= t * 95 THEN 'B'
        WHEN t < 0 AND running * 100 >= t * 80 THEN 'A'
        WHEN t < 0 AND running * 100 >= t * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class,
    CAST(CAST(sign(q_c) * ((2 * abs(q_c) * 100 + (SELECT n FROM n_days)) // (2 * (SELECT n FROM n_days))) AS DECIMAL(20, 0))
         * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(12, 4)) AS daily_mean,
    CAST(CAST(daily_stddev AS VARCHAR) AS DECIMAL(12, 4)) AS daily_stddev,
    TRY_CAST(CAST(ss AS VARCHAR) AS DECIMAL(12, 2)) AS safety_stock,
    TRY_CAST(CAST(rop AS VARCHAR) AS DECIMAL(12, 2)) AS reorder_point
FROM unrounded
