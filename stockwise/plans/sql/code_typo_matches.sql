unmatched AS (
    SELECT codigo_peca, count(*) AS lines FROM lines
    WHERE codigo_peca IS NOT NULL AND codigo_peca NOT IN (SELECT part_code FROM parts)
    GROUP BY codigo_peca
)
SELECT codigo_peca, part_code, lines FROM unmatched JOIN parts ON damerau_levenshtein(codigo_peca, part_code) = 1
