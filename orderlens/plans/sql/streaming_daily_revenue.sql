WITH o AS (SELECT id, min(order_date) AS order_date FROM raw_orders WHERE id IS NOT NULL GROUP BY id),
p AS (SELECT order_id, sum(amount) AS cents FROM (SELECT DISTINCT * FROM raw_payments WHERE id IS NOT NULL AND amount IS NOT NULL) GROUP BY order_id)
SELECT order_date, count(*) AS orders, count(order_id) AS paid_orders, CAST(coalesce(sum(cents), 0) * 0.01 AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN p ON order_id = id WHERE order_date IS NOT NULL GROUP BY order_date
