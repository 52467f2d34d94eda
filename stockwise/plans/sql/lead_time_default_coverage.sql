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
grid AS (
    SELECT * FROM (VALUES ('A'), ('B'), ('C')) a(abc_class),
                  (VALUES ('default'), ('invalid'), ('own')) s(lead_source)
),
per AS (
    SELECT c.abc_class,
        CASE WHEN p.lead_time_days IS NULL THEN 'default' WHEN p.lead_time_days < 0 THEN 'invalid' ELSE 'own' END AS lead_source,
        count(*) AS parts
    FROM classified c LEFT JOIN parts p USING (part_id)
    GROUP BY ALL
)
SELECT g.abc_class, g.lead_source, coalesce(per.parts, 0) AS parts
FROM grid g LEFT JOIN per USING (abc_class, lead_source)
