period AS (SELECT as_of - 180 AS first, as_of AS last FROM params),
before AS (SELECT s.* FROM sales s, period WHERE s.sale_date BETWEEN first - 366 AND first - 1),
span AS (SELECT count(*) AS n FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM before), generate_series(lo, hi, INTERVAL 1 DAY)),
per_day AS (SELECT part_id, sale_date, CAST(sum(quantity) AS DOUBLE) AS q FROM before GROUP BY ALL),
policy AS (
    SELECT part_id, part_code, coalesce(lead_time_days, 7) AS lead, sum(q) / n AS mean,
           CASE WHEN n > 1 THEN sqrt(greatest(n * sum(q * q) - sum(q) * sum(q), 0) / (n * (n - 1.0))) ELSE 0 END AS dev
    FROM per_day JOIN parts USING (part_id), span GROUP BY part_id, part_code, lead_time_days, n
),
points AS (
    SELECT part_id, part_code, CAST(lead AS INTEGER) AS lead_time_days,
           TRY_CAST(CAST(mean * lead + 1.65 * dev * sqrt(lead) AS VARCHAR) AS DECIMAL(12, 2)) AS reorder_point
    FROM policy WHERE lead >= 1
),
starts AS (SELECT CAST(d AS DATE) AS start FROM period, generate_series(first, last, INTERVAL 1 DAY) g(d)),
trials AS (
    SELECT p.part_id, s.start, coalesce(sum(x.quantity), 0) AS demand
    FROM points p JOIN starts s ON s.start + p.lead_time_days - 1 <= (SELECT last FROM period)
    LEFT JOIN sales x ON x.part_id = p.part_id AND x.sale_date BETWEEN s.start AND s.start + p.lead_time_days - 1
    GROUP BY ALL
)
SELECT part_code, lead_time_days, reorder_point, count(start) AS trials,
       count_if(demand <= reorder_point) AS covered,
       CASE WHEN count(start) > 0 THEN count_if(demand <= reorder_point) / count(start) END AS service_level
FROM points LEFT JOIN trials USING (part_id) GROUP BY part_code, lead_time_days, reorder_point
