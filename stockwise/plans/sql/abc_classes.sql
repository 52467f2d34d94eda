totals AS (
    SELECT part_id, sum(quantity) AS total_quantity, sum(line_total) AS total_value
    FROM window_sales GROUP BY part_id
),
ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY total_value DESC, part_id) AS revenue_rank,
        sum(total_value) OVER (ORDER BY total_value DESC, part_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(total_value) OVER () AS t
    FROM totals
),
cents AS (
    SELECT *, CAST(running * 100 AS HUGEINT) AS r_c, CAST(t * 100 AS HUGEINT) AS t_c FROM ranked
)
SELECT
    part_id,
    CAST(total_quantity AS DECIMAL(22, 2)) AS total_quantity,
    CAST(total_value AS DECIMAL(22, 2)) AS total_value,
    revenue_rank,
    CASE WHEN t_c <> 0 THEN CAST(
        CAST(sign(r_c) * sign(t_c) * ((2 * abs(r_c) * 10000 + abs(t_c)) // (2 * abs(t_c))) AS DECIMAL(20, 0))
        * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(5, 2)) END AS cumulative_pct,
    CASE
        WHEN t > 0 AND running * 100 <= t * 80 THEN 'A'
        WHEN t > 0 AND running * 100 <= t * 95 THEN 'B'
        WHEN t < 0 AND running * 100 >= t * 80 THEN 'A'
        WHEN t < 0 AND running * 100 >= t * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM cents
