notices AS (
    SELECT n.* FROM (SELECT * FROM lead_time_updates QUALIFY row_number() OVER (PARTITION BY notice_id) = 1) n
    JOIN parts p ON p.part_code = n.codigo
    WHERE n.prazo_dias IS NOT NULL AND n.prazo_dias >= 0
)
SELECT codigo AS part_code, CAST(prazo_dias AS INTEGER) AS lead_time_days, fornecedor AS supplier, informed_at, notice_id,
       count(*) OVER (PARTITION BY codigo) AS notices
FROM notices
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY informed_at DESC, notice_id DESC) = 1
