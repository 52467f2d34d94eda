sides AS (
    SELECT 'before' AS side, part_id, line_total FROM sales, params
    WHERE sale_date <= CAST(params.as_of - INTERVAL 1 YEAR AS DATE) AND sale_date >= CAST(params.as_of - INTERVAL 1 YEAR AS DATE) - 365
    UNION ALL
    SELECT 'after', part_id, line_total FROM sales, params
    WHERE sale_date <= params.as_of AND sale_date >= params.as_of - 365
),
totals AS (SELECT side, part_id, sum(line_total) AS v FROM sides GROUP BY ALL),
ranked AS (
    SELECT *,
        sum(v) OVER (PARTITION BY side ORDER BY v DESC, part_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(v) OVER (PARTITION BY side) AS t
    FROM totals
),
classed AS (
    SELECT side, part_id,
        CASE
            WHEN t > 0 AND running * 100 <= t * 80 THEN 'A'
            WHEN t > 0 AND running * 100 <= t * 95 THEN 'B'
            WHEN t < 0 AND running * 100 >= t * 80 THEN 'A'
            WHEN t < 0 AND running * 100 >= t * 95 THEN 'B'
            ELSE 'C'
        END AS abc_class
    FROM ranked
)
SELECT part_id,
    max(abc_class) FILTER (WHERE side = 'before') AS class_before,
    max(abc_class) FILTER (WHERE side = 'after') AS class_after,
    max(abc_class) FILTER (WHERE side = 'before') IS DISTINCT FROM max(abc_class) FILTER (WHERE side = 'after') AS changed
FROM classed GROUP BY part_id
