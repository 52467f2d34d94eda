counts AS (
    SELECT codigo AS part_code, data AS counted_on, CAST(saldo AS DECIMAL(12, 2)) AS counted
    FROM stock_levels WHERE saldo IS NOT NULL AND data IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo, data ORDER BY level_id DESC) = 1
),
pairs AS (
    SELECT *, lag(counted_on) OVER w AS previous_on, lag(counted) OVER w AS previous
    FROM counts WINDOW w AS (PARTITION BY part_code ORDER BY counted_on)
),
received AS (
    SELECT c.part_code, c.counted_on, sum(CAST(r.quantidade AS DECIMAL(12, 2))) AS received
    FROM pairs c JOIN (SELECT DISTINCT * FROM purchase_receipts) r
      ON r.codigo = c.part_code AND r.recebido_em > c.previous_on AND r.recebido_em <= c.counted_on
    GROUP BY ALL
),
sold AS (
    SELECT c.part_code, c.counted_on, sum(s.quantity) AS sold
    FROM pairs c JOIN parts p USING (part_code) JOIN sales s
      ON s.part_id = p.part_id AND s.sale_date > c.previous_on AND s.sale_date <= c.counted_on
    GROUP BY ALL
),
compared AS (
    SELECT part_code, counted_on, previous_on, coalesce(received, 0) AS received, coalesce(sold, 0) AS sold,
           previous + coalesce(received, 0) - coalesce(sold, 0) AS expected, counted, unit_cost
    FROM pairs JOIN parts USING (part_code)
    LEFT JOIN received USING (part_code, counted_on) LEFT JOIN sold USING (part_code, counted_on)
    WHERE previous_on IS NOT NULL
)
SELECT part_code, counted_on, previous_on, received, sold, expected, counted, counted - expected AS difference,
       CAST(round((counted - expected) * unit_cost, 2) AS DECIMAL(22, 2)) AS difference_value
FROM compared WHERE counted <> expected
