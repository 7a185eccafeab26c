SELECT d.customer_id, d.full_name AS customer_name, d.customer_segment, d.customer_status,
       CAST(DATE '2025-07-01' - max(f.order_date) AS INTEGER) AS recency_days,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       count(DISTINCT f.order_id) AS frequency_orders,
       count(DISTINCT date_trunc('month', f.order_date)) AS frequency_months_active,
       sum(f.total_c) AS monetary_c, count(*) AS n_rows,
       CAST(max(f.order_date) - min(f.order_date) + 1 AS INTEGER) AS customer_lifespan_days,
       count(*) FILTER (WHERE f.used_coupon = 1) AS coupon_usage_count,
       count(*) FILTER (WHERE f.order_value_segment = 'High Value Order') AS high_value_orders,
       strftime(max(f.order_date), '%Y-%m') AS last_activity_month,
       sum(f.card_c) AS card_c, sum(f.coupon_c) AS coupon_c
FROM order_fact_cents f JOIN customer_dimension_cents d ON d.customer_id = f.customer_id
WHERE f.is_completed AND f.order_date IS NOT NULL
GROUP BY d.customer_id, d.full_name, d.customer_segment, d.customer_status
