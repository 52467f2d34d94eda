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
dec AS (
    SELECT CAST(ceil(revenue_rank * 10.0 / (SELECT count(*) FROM classified)) AS INTEGER) AS decile, total_value
    FROM classified
),
per AS (SELECT decile, count(*) AS parts, sum(total_value) AS total_value FROM dec GROUP BY decile)
SELECT decile, parts, CAST(total_value AS DECIMAL(22, 2)) AS total_value,
    CASE WHEN sum(total_value) OVER () <> 0 THEN
        CAST(sum(total_value) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
        / CAST(sum(total_value) OVER () AS DOUBLE) * 100 END AS cumulative_value_pct
FROM per
