per AS (
    SELECT codigo, count(*) AS lines, min(line_no) AS kept_line_no,
           count(DISTINCT descricao) + max(CAST(descricao IS NULL AS INTEGER)) AS n1,
           count(DISTINCT categoria) + max(CAST(categoria IS NULL AS INTEGER)) AS n2,
           count(DISTINCT fornecedor) + max(CAST(fornecedor IS NULL AS INTEGER)) AS n3,
           count(DISTINCT custo) + max(CAST(custo IS NULL AS INTEGER)) AS n4,
           count(DISTINCT prazo_entrega) + max(CAST(prazo_entrega IS NULL AS INTEGER)) AS n5,
           count(DISTINCT ativo) + max(CAST(ativo IS NULL AS INTEGER)) AS n6
    FROM part_export GROUP BY codigo HAVING count(*) > 1
)
SELECT codigo, lines,
    list_filter([CASE WHEN n1 > 1 THEN 'descricao' END, CASE WHEN n2 > 1 THEN 'categoria' END,
                 CASE WHEN n3 > 1 THEN 'fornecedor' END, CASE WHEN n4 > 1 THEN 'custo' END,
                 CASE WHEN n5 > 1 THEN 'prazo_entrega' END, CASE WHEN n6 > 1 THEN 'ativo' END], lambda x: x IS NOT NULL)
        AS differing_columns,
    kept_line_no
FROM per
WHERE n1 > 1 OR n2 > 1 OR n3 > 1 OR n4 > 1 OR n5 > 1 OR n6 > 1
