bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM window_sales),
days AS (SELECT CAST(d AS DATE) AS calendar_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
sold AS (SELECT DISTINCT part_id FROM window_sales),
daily AS (SELECT part_id, sale_date, sum(quantity) AS q FROM window_sales GROUP BY part_id, sale_date),
dense AS (
    SELECT s.part_id, CAST(coalesce(q, 0) AS DOUBLE) AS q
    FROM sold s CROSS JOIN days d
    LEFT JOIN daily ON daily.part_id = s.part_id AND daily.sale_date = d.calendar_date
),
stats AS (
    SELECT part_id, avg(q) AS daily_mean, coalesce(stddev_samp(q), 0) AS daily_stddev
    FROM dense GROUP BY part_id
),
led AS (
    SELECT st.*, CAST(coalesce(p.lead_time_days, 7) AS INTEGER) AS lead_time_days
    FROM stats st LEFT JOIN parts p USING (part_id)
)
SELECT
    part_id, lead_time_days, daily_mean, daily_stddev,
    CASE WHEN lead_time_days >= 0 THEN 1.65 * daily_stddev * sqrt(lead_time_days) END AS safety_stock,
    CASE WHEN lead_time_days >= 0
         THEN daily_mean * lead_time_days + 1.65 * daily_stddev * sqrt(lead_time_days) END AS reorder_point
FROM led
