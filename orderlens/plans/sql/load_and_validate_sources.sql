WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL) AS bad
  FROM raw_customers),
o AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE id IS NULL OR user_id IS NULL OR order_date IS NULL OR status IS NULL
           OR status NOT IN ('completed', 'returned', 'return_pending', 'shipped', 'placed')
           OR NOT EXISTS (SELECT 1 FROM raw_customers x WHERE x.id = raw_orders.user_id)) AS bad
  FROM raw_orders),
p AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE id IS NULL OR order_id IS NULL OR payment_method IS NULL OR amount IS NULL
           OR payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
           OR NOT EXISTS (SELECT 1 FROM raw_orders x WHERE x.id = raw_payments.order_id)) AS bad
  FROM raw_payments)
SELECT 'customers' AS source_name, n AS rows_read, n - bad AS rows_valid, bad AS rows_quarantined FROM c
UNION ALL SELECT 'orders', n, n - bad, bad FROM o
UNION ALL SELECT 'payments', n, n - bad, bad FROM p
