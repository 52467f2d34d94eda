stock AS (
    SELECT codigo, CAST(saldo AS DECIMAL(12, 2)) AS on_hand, data AS counted_on
    FROM stock_levels, params WHERE saldo IS NOT NULL AND data <= as_of
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY data DESC, level_id DESC) = 1
),
held AS (SELECT * FROM stock JOIN parts ON part_code = codigo WHERE on_hand > 0),
arrived AS (
    SELECT h.part_code, h.unit_cost, h.on_hand, r.receipt_id, r.fornecedor, r.recebido_em,
           CAST(r.quantidade AS DECIMAL(12, 2)) AS units,
           sum(CAST(r.quantidade AS DECIMAL(12, 2))) OVER (
               PARTITION BY h.part_code ORDER BY r.recebido_em DESC, r.receipt_id DESC ROWS UNBOUNDED PRECEDING) AS upto
    FROM (SELECT DISTINCT * FROM purchase_receipts) r JOIN held h USING (codigo)
    WHERE r.quantidade > 0 AND r.recebido_em <= h.counted_on
),
aged AS (
    SELECT part_code, receipt_id, fornecedor AS supplier, recebido_em AS received_on, unit_cost,
           least(units, on_hand - (upto - units)) AS quantity
    FROM arrived
    UNION ALL
    SELECT h.part_code, NULL, h.supplier, NULL, h.unit_cost, h.on_hand - coalesce(t.total, 0)
    FROM held h LEFT JOIN (SELECT part_code, max(upto) AS total FROM arrived GROUP BY part_code) t USING (part_code)
),
terms AS (
    SELECT t.* FROM supplier_terms t, params WHERE vigente_desde <= as_of
    QUALIFY row_number() OVER (PARTITION BY fornecedor ORDER BY vigente_desde DESC, term_id DESC) = 1
),
cover AS (
    SELECT h.part_code, h.unit_cost, CASE WHEN k.mean > 0 THEN h.on_hand / k.mean END AS days_of_cover
    FROM held h LEFT JOIN known_policy k USING (part_id)
),
units AS (
    SELECT a.part_code, a.supplier, c.days_of_cover, c.unit_cost, sum(a.quantity) AS quantity, coalesce(t.devolucao_pct, 100) AS pct
    FROM aged a JOIN cover c USING (part_code) JOIN terms t ON t.fornecedor = a.supplier, params
    WHERE a.quantity > 0 AND (c.days_of_cover IS NULL OR c.days_of_cover > 365) AND t.devolucao = 'S'
      AND (t.devolucao_dias IS NULL OR t.devolucao_dias >= as_of - a.received_on)
    GROUP BY ALL
)
SELECT part_code, supplier, days_of_cover, CAST(quantity AS DECIMAL(12, 2)) AS quantity,
       CAST(quantity * unit_cost AS DECIMAL(22, 2)) AS stock_value,
       CAST(quantity * unit_cost * pct * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(22, 2)) AS refund_value
FROM units
