WITH t AS (
  SELECT total_c, completed_orders,
         CASE WHEN total_c >= 50000 AND completed_orders >= 5 THEN 'VIP'
              WHEN total_c >= 20000 AND completed_orders >= 3 THEN 'Premium'
              WHEN total_c >= 5000 AND completed_orders >= 2 THEN 'Regular' ELSE 'Basic' END AS value_tier
  FROM customer_dimension_cents)
SELECT value_tier, count(*) AS customers, CAST(sum(total_c) * 0.01 AS DECIMAL(18,2)) AS total_spent_usd,
       CAST({rq('sum(total_c)', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_spent_usd,
       CAST({rq('sum(completed_orders) * 100', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_completed_orders,
       CAST({rq('count(*) * 10000', 'sum(count(*)) OVER ()')} * 0.01 AS DECIMAL(18,2)) AS customer_share_pct
FROM t GROUP BY value_tier
