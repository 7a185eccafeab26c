WITH g AS (
  SELECT date_trunc('month', order_date) AS mo, count(DISTINCT customer_id) AS monthly_customers,
         count(DISTINCT order_id) AS monthly_orders, sum(total_c) AS rev_c, count(*) AS n
  FROM order_fact_cents WHERE order_date IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(rev_c) OVER (ORDER BY mo) AS prev_c FROM g)
SELECT strftime(mo, '%Y-%m') AS month_label, monthly_customers, monthly_orders,
       CAST(rev_c * 0.01 AS DECIMAL(18,2)) AS monthly_revenue,
       CAST({rq('rev_c', 'n')} * 0.01 AS DECIMAL(18,2)) AS monthly_aov,
       CAST(prev_c * 0.01 AS DECIMAL(18,2)) AS prev_month_revenue,
       CAST({rq('(rev_c - prev_c) * 10000', 'prev_c')} * 0.01 AS DECIMAL(18,2)) AS revenue_growth_pct
FROM l
