SELECT user_id AS customer_id, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM raw_orders WHERE user_id IS NOT NULL GROUP BY user_id
