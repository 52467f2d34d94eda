unmatched AS (
    SELECT codigo_peca, count(*) AS lines FROM lines l
    WHERE codigo_peca IS NOT NULL AND NOT EXISTS (SELECT 1 FROM part_export pe WHERE pe.codigo = l.codigo_peca)
    GROUP BY codigo_peca
),
codes AS (SELECT DISTINCT codigo AS part_code FROM part_export WHERE codigo IS NOT NULL)
SELECT u.codigo_peca, c.part_code, u.lines
FROM unmatched u JOIN codes c
  ON upper(regexp_replace(u.codigo_peca, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
   = upper(regexp_replace(c.part_code, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
