stock AS (
    SELECT codigo, CAST(saldo AS DECIMAL(12, 2)) AS on_hand,
           CASE WHEN embalagem >= 1 THEN embalagem ELSE 1 END AS pack_size
    FROM stock_levels, params WHERE saldo IS NOT NULL AND data <= as_of
    QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY data DESC, level_id DESC) = 1
)
SELECT p.part_code, p.description, s.on_hand,
       CAST(s.on_hand * p.unit_cost AS DECIMAL(22, 2)) AS stock_value,
       k.abc_class, CASE WHEN k.mean > 0 THEN s.on_hand / k.mean END AS days_of_cover
FROM stock s JOIN parts p ON p.part_code = s.codigo LEFT JOIN known_policy k USING (part_id)
WHERE s.on_hand > 0
