notices AS (
    SELECT DISTINCT n.codigo, n.informed_at, n.notice_id, n.prazo_dias
    FROM lead_time_updates n JOIN parts p ON p.part_code = n.codigo WHERE n.prazo_dias >= 0
    QUALIFY row_number() OVER (PARTITION BY n.codigo, n.informed_at ORDER BY n.notice_id DESC) = 1
),
receipts AS (
    SELECT *, recebido_em - pedido_em AS observed, CAST(pedido_em AS TIMESTAMP) AS ordered_at FROM purchase_receipts
    WHERE recebido_em >= pedido_em QUALIFY row_number() OVER (PARTITION BY receipt_id) = 1
),
quoted AS (
    SELECT r.fornecedor, r.observed, n.prazo_dias AS quote
    FROM receipts r ASOF LEFT JOIN notices n ON n.codigo = r.codigo AND n.informed_at <= r.ordered_at
)
SELECT fornecedor, count(*) AS receipts, avg(observed) AS observed_mean_days,
       coalesce(stddev_samp(observed), 0) AS observed_stddev_days,
       CAST((2 * sum(observed) + count(*)) // (2 * count(*)) AS INTEGER) AS measured_lead_time_days,
       count(quote) AS quoted_receipts, avg(quote) AS quoted_mean_days, avg(observed - quote) AS mean_delay_days,
       avg(CASE WHEN quote IS NOT NULL THEN CAST(observed > quote AS INTEGER) END) AS late_share
FROM quoted GROUP BY fornecedor
