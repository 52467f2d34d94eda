totals AS (SELECT part_id, sum(quantity) AS q, sum(line_total) AS v FROM window_sales GROUP BY part_id),
m AS (
    SELECT t.part_id, t.q, t.v, CAST(t.q * p.unit_cost AS DECIMAL(22, 2)) AS cost_value
    FROM totals t LEFT JOIN parts p USING (part_id)
)
SELECT part_id, CAST(q AS DECIMAL(22, 2)) AS total_quantity, CAST(v AS DECIMAL(22, 2)) AS total_value,
       cost_value, CAST(v - cost_value AS DECIMAL(22, 2)) AS margin,
       CASE WHEN v <> 0 THEN CAST(v - cost_value AS DOUBLE) / CAST(v AS DOUBLE) * 100 END AS margin_pct
FROM m
