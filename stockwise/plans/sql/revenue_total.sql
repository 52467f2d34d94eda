SELECT
    CAST(coalesce(sum(line_total), 0) AS DECIMAL(22, 2)) AS total_value,
    count(DISTINCT part_id) AS parts_sold,
    count(*) AS sale_lines
FROM window_sales
