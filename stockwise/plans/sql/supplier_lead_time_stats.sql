notices AS (
    SELECT * FROM lead_time_updates
    WHERE prazo_dias IS NOT NULL AND prazo_dias >= 0
    QUALIFY row_number() OVER (PARTITION BY notice_id) = 1
)
SELECT fornecedor, count(*) AS notices, count(DISTINCT codigo) AS codes, CAST(min(prazo_dias) AS INTEGER) AS min_days,
       CAST(max(prazo_dias) AS INTEGER) AS max_days, avg(prazo_dias) AS mean_days, max(informed_at) AS last_informed_at
FROM notices GROUP BY fornecedor
