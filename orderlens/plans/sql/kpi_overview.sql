WITH c AS (SELECT max(order_date) - 30 AS cutoff FROM order_fact_cents),
g AS (
  SELECT count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
         sum(total_c) AS rev_c, count(*) AS n,
         count(DISTINCT order_id) FILTER (WHERE is_completed) AS completed_orders,
         count(DISTINCT customer_id) FILTER (WHERE order_date >= c.cutoff) AS active_customers_30d,
         count(DISTINCT order_id) FILTER (WHERE order_date >= c.cutoff) AS orders_30d,
         coalesce(sum(total_c) FILTER (WHERE order_date >= c.cutoff), 0) AS rev30_c
  FROM order_fact_cents, c)
SELECT total_customers, total_orders, CAST(rev_c * 0.01 AS DECIMAL(18,2)) AS total_revenue,
       CAST({rq('rev_c', 'n')} * 0.01 AS DECIMAL(18,2)) AS avg_order_value, completed_orders,
       CAST({rq('completed_orders * 10000', 'total_orders')} * 0.01 AS DECIMAL(18,2)) AS completion_rate_pct,
       active_customers_30d, orders_30d, CAST(rev30_c * 0.01 AS DECIMAL(18,2)) AS revenue_30d
FROM g
