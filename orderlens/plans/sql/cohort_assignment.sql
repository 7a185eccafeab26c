SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
       count(DISTINCT order_id) AS total_orders, CAST(sum(total_c) * 0.01 AS DECIMAL(18,2)) AS total_spent
FROM order_fact_cents WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
