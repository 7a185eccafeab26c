SELECT customer_id, full_name, CAST(total_c * 0.01 AS DECIMAL(18,2)) AS total_spent_usd, completed_orders,
       CASE WHEN total_c >= 50000 AND completed_orders >= 5 THEN 'VIP'
            WHEN total_c >= 20000 AND completed_orders >= 3 THEN 'Premium'
            WHEN total_c >= 5000 AND completed_orders >= 2 THEN 'Regular' ELSE 'Basic' END AS value_tier
FROM customer_dimension_cents
