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
SELECT count(*) FILTER (WHERE abc_class = 'A') AS parts_a,
       count(*) FILTER (WHERE abc_class = 'B') AS parts_b,
       count(*) FILTER (WHERE abc_class = 'C') AS parts_c,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(22, 2)) AS total_value,
       365 AS window_days
FROM classified
