SELECT part_id,
       count(*) FILTER (WHERE quantity < 0) AS return_lines,
       CAST(-sum(quantity) FILTER (WHERE quantity < 0) AS DECIMAL(22, 2)) AS returned_quantity,
       CAST(-sum(line_total) FILTER (WHERE quantity < 0) AS DECIMAL(22, 2)) AS returned_value,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS DECIMAL(22, 2)) AS sold_quantity,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) <> 0 THEN
           CAST(-sum(quantity) FILTER (WHERE quantity < 0) AS DOUBLE)
           / CAST(sum(quantity) FILTER (WHERE quantity > 0) AS DOUBLE) END AS return_rate
FROM sales GROUP BY part_id
HAVING count(*) FILTER (WHERE quantity < 0) > 0
