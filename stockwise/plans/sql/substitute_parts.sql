worded AS (
    SELECT part_id, part_code, list_distinct(list_filter(
        regexp_split_to_array(nfc_normalize(upper(description)), '\s+'), lambda w: w <> '')) AS words
    FROM parts WHERE description IS NOT NULL
),
alike AS (
    SELECT a.part_id, a.part_code, b.part_id AS other_id, b.part_code AS substitute_code,
           len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)) AS either
    FROM worded a JOIN worded b ON a.part_id <> b.part_id AND len(a.words) > 0 AND len(b.words) > 0
    WHERE len(list_intersect(a.words, b.words)) * 100 >= 85 * (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))
),
counts AS (
    SELECT codigo, data, saldo FROM stock_levels WHERE saldo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo, data ORDER BY level_id DESC) = 1
),
out_days AS (
    SELECT k.part_id, k.calendar_date
    FROM known_dense k JOIN parts p USING (part_id)
    ASOF JOIN counts c ON c.codigo = p.part_code AND c.data <= k.calendar_date
    WHERE NOT k.sold AND c.saldo <= 0
),
sold AS (
    SELECT s.part_id, s.other_id, sum(k.q) FILTER (WHERE o.part_id IS NOT NULL) AS during, sum(k.q) FILTER (WHERE o.part_id IS NULL) AS otherwise
    FROM alike s JOIN known_daily k ON k.part_id = s.other_id
    LEFT JOIN out_days o ON o.part_id = s.part_id AND o.calendar_date = k.sale_date
    GROUP BY ALL
)
SELECT part_code, substitute_code, shared / either AS similarity,
       CAST((SELECT count(*) FROM out_days o WHERE o.part_id = s.part_id) AS INTEGER) AS stockout_days,
       CAST(coalesce(during, 0) AS DECIMAL(22, 2)) AS sold_during, CAST(coalesce(otherwise, 0) AS DECIMAL(22, 2)) AS sold_otherwise
FROM alike s LEFT JOIN sold USING (part_id, other_id)
