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
),
grid AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) a(abc_class)),
per AS (SELECT abc_class, count(*) AS parts, sum(total_value) AS v FROM classified GROUP BY abc_class),
cells AS (
    SELECT g.abc_class, coalesce(per.parts, 0) AS parts, CAST(coalesce(per.v, 0) AS DECIMAL(22, 2)) AS total_value
    FROM grid g LEFT JOIN per USING (abc_class)
)
SELECT *, CASE WHEN sum(total_value) OVER () <> 0
    THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) * 100 END AS value_share_pct
FROM cells
