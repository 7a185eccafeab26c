WITH paid AS (SELECT DISTINCT order_id FROM raw_payments WHERE order_id IS NOT NULL),
d AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, p.order_id IS NULL AS unpaid
  FROM raw_orders o LEFT JOIN paid p ON p.order_id = o.id
  WHERE o.status = 'completed' AND o.order_date IS NOT NULL)
SELECT order_month, count(*) AS completed_orders, count(*) FILTER (WHERE unpaid) AS unpaid_orders,
       CAST({rq('count(*) FILTER (WHERE unpaid) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS unpaid_pct
FROM d GROUP BY order_month
