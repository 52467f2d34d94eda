firsts AS (SELECT * FROM part_export QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY line_no) = 1),
lines_left AS (
    SELECT l.*, p.part_id FROM lines l LEFT JOIN parts p ON l.codigo_peca = p.part_code
)
SELECT * FROM (VALUES
    ('part_code_null', (SELECT count(*) FROM part_export WHERE codigo IS NULL)),
    ('part_code_repeated', (SELECT count(*) FROM part_export) - (SELECT count(*) FROM firsts)),
    ('part_description_null', (SELECT count(*) FROM firsts WHERE descricao IS NULL)),
    ('sale_line_replayed', (SELECT count(*) FROM sale_export) - (SELECT count(*) FROM lines)),
    ('sale_code_unmatched', (SELECT count(*) FROM lines_left WHERE part_id IS NULL)),
    ('sale_date_bad', (SELECT count(*) FROM resolved WHERE sale_date IS NULL)),
    ('sale_quantity_bad', (SELECT count(*) FROM resolved WHERE quantity IS NULL)),
    ('sale_price_bad', (SELECT count(*) FROM resolved WHERE unit_price IS NULL))
) v(rule, violations)
