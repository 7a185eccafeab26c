WITH a AS (
  SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
         count(DISTINCT order_id) AS total_orders, sum(total_c) AS spent_c,
         max(order_date) - min(order_date) AS lifespan
  FROM order_fact_cents WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id)
SELECT cohort_month, count(*) AS cohort_size,
       CAST({rq('sum(total_orders) * 100', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_orders_per_customer,
       CAST({rq('sum(spent_c)', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_customer_ltv,
       CAST(sum(spent_c) * 0.01 AS DECIMAL(18,2)) AS total_cohort_revenue,
       CAST({rq('sum(lifespan) * 10', 'count(*)')} * 0.1 AS DECIMAL(18,1)) AS avg_customer_lifespan_days,
       count(*) FILTER (WHERE total_orders = 1) AS one_time_buyers,
       count(*) FILTER (WHERE total_orders BETWEEN 2 AND 4) AS repeat_buyers_2_4,
       count(*) FILTER (WHERE total_orders >= 5) AS loyal_customers_5plus,
       CAST({rq('count(*) FILTER (WHERE total_orders = 1) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS one_time_buyer_pct,
       CAST({rq('(count(*) - count(*) FILTER (WHERE total_orders = 1)) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS repeat_buyer_pct
FROM a GROUP BY cohort_month
