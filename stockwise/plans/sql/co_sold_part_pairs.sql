used AS (SELECT DISTINCT order_ref, part_id FROM sales WHERE order_ref IS NOT NULL),
alone AS (SELECT part_id, count(*) AS n FROM used GROUP BY part_id),
pairs AS (
    SELECT a.part_id AS part_a, b.part_id AS part_b, count(*) AS orders
    FROM used a JOIN used b ON a.order_ref = b.order_ref AND a.part_id < b.part_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT part_a, part_b, orders, a.n AS orders_a, b.n AS orders_b
FROM pairs JOIN alone a ON a.part_id = part_a JOIN alone b ON b.part_id = part_b
