upto AS (SELECT s.* FROM sales s, params WHERE sale_date <= as_of),
span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM upto),
daily AS (SELECT part_id, sale_date, CAST(sum(quantity) * 100 AS HUGEINT) AS q FROM upto GROUP BY ALL),
dense AS (
    SELECT p.part_id, CAST(d AS DATE) AS day, coalesce(q, 0) AS q
    FROM (SELECT DISTINCT part_id FROM daily) p
    CROSS JOIN (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM span)
    LEFT JOIN daily ON daily.part_id = p.part_id AND daily.sale_date = CAST(d AS DATE)
),
sums AS (
    SELECT part_id, day, row_number() OVER w - 1 AS n1, count(*) OVER p - (row_number() OVER w - 1) AS n2,
           sum(q) OVER w - q AS s1, sum(q) OVER p - (sum(q) OVER w - q) AS s2, sum(q * q) OVER p AS squares
    FROM dense WINDOW w AS (PARTITION BY part_id ORDER BY day ROWS UNBOUNDED PRECEDING), p AS (PARTITION BY part_id)
),
-- With all splits over one denominator, whole numbers compare them: the error falls as this rises.
splits AS (
    SELECT *, s1 * s1 / CAST(n1 AS DOUBLE) + s2 * s2 / CAST(n2 AS DOUBLE) AS gain FROM sums WHERE n1 >= 28 AND n2 >= 28
)
SELECT part_code, day AS shift_date, s1 / (100.0 * n1) AS mean_before, s2 / (100.0 * n2) AS mean_after,
       CASE WHEN squares * (n1 + n2) <> (s1 + s2) * (s1 + s2)
            THEN 1 - (squares - gain) / (squares - (s1 + s2) * (s1 + s2) / CAST(n1 + n2 AS DOUBLE)) END AS explained
FROM splits JOIN parts USING (part_id)
QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY gain DESC, day) = 1
