notices AS (
    SELECT n.* FROM (SELECT * FROM lead_time_updates QUALIFY row_number() OVER (PARTITION BY notice_id) = 1) n
    WHERE n.prazo_dias IS NOT NULL AND n.prazo_dias >= 0
),
latest AS (
    SELECT codigo, prazo_dias FROM notices
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY informed_at DESC, notice_id DESC) = 1
)
SELECT p.part_id, p.part_code, p.description, p.category, p.supplier, p.unit_cost,
       CAST(coalesce(l.prazo_dias, p.lead_time_days) AS INTEGER) AS lead_time_days, p.active
FROM parts p LEFT JOIN latest l ON l.codigo = p.part_code
