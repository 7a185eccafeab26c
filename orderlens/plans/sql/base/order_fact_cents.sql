SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.is_completed, o.is_returned,
       d.full_name AS customer_name, d.customer_segment, d.customer_status,
       coalesce(r.total_c, 0) AS total_c, coalesce(r.payment_count, 0) AS payment_count,
       coalesce(r.card_c, 0) AS card_c, coalesce(r.bank_c, 0) AS bank_c, coalesce(r.coupon_c, 0) AS coupon_c,
       r.payment_methods_used, coalesce(r.used_coupon, 0) AS used_coupon,
       coalesce(r.used_credit_card, 0) AS used_credit_card,
       CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(month(o.order_date) AS INTEGER) AS order_month,
       CAST(day(o.order_date) AS INTEGER) AS order_day, strftime(o.order_date, '%a') AS order_day_name,
       CAST(quarter(o.order_date) AS INTEGER) AS order_quarter,
       CASE WHEN coalesce(r.total_c, 0) >= 3000 THEN 'High Value Order'
            WHEN coalesce(r.total_c, 0) >= 1500 THEN 'Medium Value Order'
            WHEN coalesce(r.total_c, 0) > 0 THEN 'Low Value Order' ELSE 'No Payment' END AS order_value_segment
FROM stg_orders o
LEFT JOIN order_payment_rollup_cents r ON r.order_id = o.order_id
LEFT JOIN customer_dimension_cents d ON d.customer_id = o.customer_id
