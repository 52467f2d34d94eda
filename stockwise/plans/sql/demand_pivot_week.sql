recent AS (
    SELECT part_id, CAST(sale_date - (SELECT as_of FROM params) + 7 AS INTEGER) AS day, quantity
    FROM sales WHERE sale_date BETWEEN (SELECT as_of FROM params) - 6 AND (SELECT as_of FROM params)
)
SELECT part_id,
    CAST(coalesce(sum(quantity) FILTER (WHERE day = 1), 0) AS DECIMAL(22, 2)) AS day_1,
    CAST(coalesce(sum(quantity) FILTER (WHERE day = 2), 0) AS DECIMAL(22, 2)) AS day_2,
    CAST(coalesce(sum(quantity) FILTER (WHERE day = 3), 0) AS DECIMAL(22, 2)) AS day_3,
    CAST(coalesce(sum(quantity) FILTER (WHERE day = 4), 0) AS DECIMAL(22, 2)) AS day_4,
    CAST(coalesce(sum(quantity) FILTER (WHERE day = 5), 0) AS DECIMAL(22, 2)) AS day_5,
    CAST(coalesce(sum(quantity) FILTER (WHERE day = 6), 0) AS DECIMAL(22, 2)) AS day_6,
    CAST(coalesce(sum(quantity) FILTER (WHERE day = 7), 0) AS DECIMAL(22, 2)) AS day_7
FROM recent GROUP BY part_id
