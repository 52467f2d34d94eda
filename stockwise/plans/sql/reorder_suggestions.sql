stock AS (
    SELECT codigo, CAST(saldo AS DECIMAL(12, 2)) AS on_hand,
           CASE WHEN embalagem >= 1 THEN embalagem ELSE 1 END AS pack_size
    FROM stock_levels, params WHERE saldo IS NOT NULL AND data <= as_of
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY data DESC, level_id DESC) = 1
),
held AS (
    SELECT p.part_code, p.supplier, k.reorder_point, coalesce(s.on_hand, 0) AS on_hand, coalesce(s.pack_size, 1) AS pack_size
    FROM known_policy k JOIN parts p USING (part_id) LEFT JOIN stock s ON s.codigo = p.part_code
)
SELECT *, CAST(ceil((reorder_point - on_hand) / pack_size) * pack_size AS BIGINT) AS order_quantity
FROM held WHERE on_hand < reorder_point
