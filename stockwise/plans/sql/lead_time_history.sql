notices AS (
    SELECT n.* FROM (SELECT * FROM lead_time_updates QUALIFY row_number() OVER (PARTITION BY notice_id) = 1) n
    JOIN parts p ON p.part_code = n.codigo
    WHERE n.prazo_dias IS NOT NULL AND n.prazo_dias >= 0
),
instants AS (
    SELECT * FROM notices QUALIFY row_number() OVER (PARTITION BY codigo, informed_at ORDER BY notice_id DESC) = 1
),
starts AS (
    SELECT * FROM instants
    QUALIFY lag(prazo_dias) OVER (PARTITION BY codigo ORDER BY informed_at) IS DISTINCT FROM prazo_dias
)
SELECT codigo AS part_code, informed_at AS valid_from,
       lead(informed_at) OVER (PARTITION BY codigo ORDER BY informed_at) AS valid_to,
       CAST(prazo_dias AS INTEGER) AS lead_time_days, notice_id
FROM starts
