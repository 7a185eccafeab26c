WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
p AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL),
t AS (SELECT count(DISTINCT order_id) AS n FROM order_lines)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       orders_together / n AS support, orders_together / a.orders AS confidence_a_to_b,
       orders_together / c.orders AS confidence_b_to_a, orders_together * n / (a.orders * c.orders) AS lift
FROM pairs JOIN p a ON a.product_id = product_a JOIN p c ON c.product_id = product_b CROSS JOIN t
