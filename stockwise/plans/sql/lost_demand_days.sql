counts AS (
    SELECT codigo, data, saldo FROM stock_levels WHERE saldo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo, data ORDER BY level_id DESC) = 1
),
days AS (
    SELECT p.part_code, d.q, NOT d.sold AND coalesce(c.saldo <= 0, false) AS lost
    FROM known_dense d JOIN parts p USING (part_id)
    ASOF LEFT JOIN counts c ON c.codigo = p.part_code AND c.data <= d.calendar_date
)
SELECT part_code, CAST(count(*) AS INTEGER) AS calendar_days, CAST(count_if(lost) AS INTEGER) AS stockout_days,
       avg(q) AS daily_mean, avg(q) FILTER (NOT lost) AS in_stock_mean,
       coalesce(stddev_samp(q) FILTER (NOT lost), 0) AS in_stock_stddev
FROM days GROUP BY part_code
