SELECT
    part_id,
    CAST(sum(quantity) AS DECIMAL(22, 2)) AS total_quantity,
    CAST(sum(line_total) AS DECIMAL(22, 2)) AS total_value,
    count(*) AS sale_lines
FROM window_sales
GROUP BY part_id
