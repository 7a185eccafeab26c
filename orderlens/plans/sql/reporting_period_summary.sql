SELECT DATE '2018-01-01' AS period_start, DATE '2024-12-31' AS period_end,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(total_c), 0) * 0.01 AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT order_id) FILTER (WHERE is_completed) AS completed_orders
FROM order_fact_cents WHERE order_date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
