SELECT codigo_peca, count(*) AS lines, min(export_date) AS first_export_date, max(export_date) AS last_export_date
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM part_export pe WHERE pe.codigo = l.codigo_peca)
GROUP BY codigo_peca
