WITH r AS (
  SELECT 'unique_stg_customers_customer_id' AS check_name, 'critical' AS severity,
         (SELECT count(*) FROM (SELECT id FROM raw_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_stg_orders_order_id', 'critical', (SELECT count(*) FROM raw_orders WHERE id IS NULL)
  UNION ALL SELECT 'not_null_stg_payments_payment_id', 'critical', (SELECT count(*) FROM raw_payments WHERE id IS NULL)
  UNION ALL SELECT 'accepted_values_stg_payments_payment_method', 'warning',
         (SELECT count(DISTINCT payment_method) FROM raw_payments
          WHERE payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')))
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM r
