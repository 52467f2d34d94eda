folded AS (
    SELECT upper(regexp_replace(part_code, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS folded, min(part_code) AS part_code
    FROM parts GROUP BY 1 HAVING count(*) = 1
),
left_out AS (
    SELECT l.*, coalesce(p.part_code, f.part_code) AS part_code
    FROM lines l LEFT JOIN parts p ON p.part_code = l.codigo_peca
    LEFT JOIN folded f ON f.folded = upper(regexp_replace(l.codigo_peca, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
    WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.batch_id = l.batch_id AND s.line_no = l.line_no)
),
read AS (
    SELECT batch_id, line_no, part_code, num_os AS order_ref,
           CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS sale_date,
           CASE WHEN regexp_full_match(quantidade, '-?[0-9]+([.,][0-9]+)?')
                THEN TRY_CAST(replace(quantidade, ',', '.') AS DECIMAL(12, 2)) END AS quantity,
           CASE WHEN regexp_full_match(valor_unit, '-?[0-9]+([.,][0-9]+)?')
                THEN TRY_CAST(replace(valor_unit, ',', '.') AS DECIMAL(12, 2)) END AS unit_price
    FROM left_out WHERE part_code IS NOT NULL
)
SELECT *, TRY_CAST(quantity * unit_price AS DECIMAL(12, 2)) AS line_total
FROM read WHERE sale_date IS NOT NULL AND TRY_CAST(quantity * unit_price AS DECIMAL(12, 2)) IS NOT NULL
