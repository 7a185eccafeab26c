SELECT payment_method, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(amount), 0) * 0.01 AS DECIMAL(18,2)) AS amount_usd
FROM raw_payments p
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
GROUP BY payment_method
