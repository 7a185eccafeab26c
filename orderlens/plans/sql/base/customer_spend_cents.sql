SELECT o.user_id AS customer_id,
       coalesce(sum(p.amount), 0) AS total_c,
       sum(p.amount) AS sum_c, count(p.amount) AS n_c,
       count(DISTINCT p.payment_method) AS payment_methods_used,
       coalesce(sum(CASE WHEN p.payment_method = 'credit_card' THEN p.amount ELSE 0 END), 0) AS card_c,
       coalesce(sum(CASE WHEN p.payment_method = 'bank_transfer' THEN p.amount ELSE 0 END), 0) AS bank_c,
       coalesce(sum(CASE WHEN p.payment_method = 'coupon' THEN p.amount ELSE 0 END), 0) AS coupon_c
FROM raw_orders o JOIN raw_payments p ON p.order_id = o.id
WHERE o.status = 'completed' AND o.user_id IS NOT NULL
GROUP BY o.user_id
