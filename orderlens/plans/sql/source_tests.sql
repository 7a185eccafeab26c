SELECT 'unique_customers_id' AS test_name, CAST(id AS VARCHAR) AS failing_value, count(*) AS failing_rows
FROM raw_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'unique_orders_id', CAST(id AS VARCHAR), count(*) FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'unique_payments_id', CAST(id AS VARCHAR), count(*) FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'not_null_customers_id', NULL, count(*) FROM raw_customers WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_customers_first_name', NULL, count(*) FROM raw_customers WHERE first_name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_customers_last_name', NULL, count(*) FROM raw_customers WHERE last_name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_orders_id', NULL, count(*) FROM raw_orders WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_orders_user_id', NULL, count(*) FROM raw_orders WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_orders_order_date', NULL, count(*) FROM raw_orders WHERE order_date IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_orders_status', NULL, count(*) FROM raw_orders WHERE status IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_payments_id', NULL, count(*) FROM raw_payments WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_payments_order_id', NULL, count(*) FROM raw_payments WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_payments_payment_method', NULL, count(*) FROM raw_payments WHERE payment_method IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null_payments_amount', NULL, count(*) FROM raw_payments WHERE amount IS NULL HAVING count(*) > 0
UNION ALL SELECT 'accepted_values_orders_status', status, count(*) FROM raw_orders
  WHERE status IS NOT NULL AND status NOT IN ('completed', 'returned', 'return_pending', 'shipped', 'placed') GROUP BY status
UNION ALL SELECT 'accepted_values_payments_payment_method', payment_method, count(*) FROM raw_payments
  WHERE payment_method IS NOT NULL AND payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card') GROUP BY payment_method
UNION ALL SELECT 'relationships_orders_user_id', CAST(user_id AS VARCHAR), count(*) FROM raw_orders o
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.user_id) GROUP BY user_id
UNION ALL SELECT 'relationships_payments_order_id', CAST(order_id AS VARCHAR), count(*) FROM raw_payments p
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id) GROUP BY order_id
