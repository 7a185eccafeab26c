SELECT c.customer_id, c.first_name, c.last_name, c.full_name, c.first_name_clean, c.last_name_clean,
       coalesce(s.total_orders, 0) AS total_orders, coalesce(s.completed_orders, 0) AS completed_orders,
       s.first_order_date, s.last_order_date,
       CAST(DATE '2025-07-01' - s.last_order_date AS INTEGER) AS days_since_last_order,
       coalesce(p.total_c, 0) AS total_c,
       {rq('p.sum_c', 'p.n_c')} AS avg_c,
       coalesce(p.payment_methods_used, 0) AS payment_methods_used,
       coalesce(p.card_c, 0) AS card_c, coalesce(p.bank_c, 0) AS bank_c, coalesce(p.coupon_c, 0) AS coupon_c,
       CASE WHEN coalesce(p.total_c, 0) >= 5000 THEN 'High Value'
            WHEN coalesce(p.total_c, 0) >= 2000 THEN 'Medium Value'
            WHEN coalesce(p.total_c, 0) > 0 THEN 'Low Value' ELSE 'No Purchase' END AS customer_segment,
       CASE WHEN s.last_order_date IS NULL THEN 'Never Ordered'
            WHEN DATE '2025-07-01' - s.last_order_date <= 30 THEN 'Active'
            WHEN DATE '2025-07-01' - s.last_order_date <= 90 THEN 'At Risk' ELSE 'Churned' END AS customer_status
FROM stg_customers c
LEFT JOIN customer_order_stats s ON s.customer_id = c.customer_id
LEFT JOIN customer_spend_cents p ON p.customer_id = c.customer_id
