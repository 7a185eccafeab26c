WITH o AS (
  SELECT DISTINCT customer_id, order_id, order_date, payment_methods_used FROM order_fact_cents
  WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL AND payment_methods_used IS NOT NULL),
l AS (
  SELECT *, lag(payment_methods_used) OVER (PARTITION BY customer_id
            ORDER BY order_date, order_id NULLS FIRST, payment_methods_used) AS prev FROM o)
SELECT customer_id, count(*) AS paid_orders,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> payment_methods_used) AS method_switches,
       CAST({rq('count(*) FILTER (WHERE prev IS NOT NULL AND prev <> payment_methods_used) * 10000', 'count(*) - 1')} * 0.01 AS DECIMAL(18,2)) AS switch_rate_pct
FROM l GROUP BY customer_id
