SELECT line_no, codigo, descricao, categoria, fornecedor, custo, prazo_entrega, ativo,
       count(*) OVER (PARTITION BY codigo) AS copies
FROM part_export
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY line_no) = 1
