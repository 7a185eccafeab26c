WITH done AS (
  SELECT * FROM order_fact_cents WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM done GROUP BY 1),
act AS (
  SELECT d.customer_id, c.cohort_month, d.total_c,
         CAST((year(d.order_date) - year(c.cohort_month)) * 12 + month(d.order_date) - month(c.cohort_month) AS INTEGER) AS period_number
  FROM done d JOIN c ON c.customer_id = d.customer_id),
g AS (
  SELECT cohort_month, period_number, count(DISTINCT customer_id) AS customers_active,
         count(DISTINCT customer_id) FILTER (WHERE total_c > 0) AS paying_customers, sum(total_c) AS rev_c
  FROM act GROUP BY 1, 2),
s AS (SELECT cohort_month, customers_active AS cohort_size FROM g WHERE period_number = 0)
SELECT g.cohort_month, g.period_number,
       'Period ' || g.period_number || ' (' || CASE WHEN g.period_number = 0 THEN 'Acquisition'
         WHEN g.period_number = 1 THEN 'Month 1' WHEN g.period_number <= 3 THEN 'Early Retention'
         WHEN g.period_number <= 6 THEN 'Mid Retention' ELSE 'Long-term' END || ')' AS period_description,
       s.cohort_size, g.customers_active, g.paying_customers,
       CAST(g.rev_c * 0.01 AS DECIMAL(18,2)) AS revenue_period,
       CAST({rq('g.customers_active * 10000', 's.cohort_size')} * 0.01 AS DECIMAL(18,2)) AS retention_rate,
       CAST({rq('g.rev_c', 'g.customers_active')} * 0.01 AS DECIMAL(18,2)) AS avg_revenue_per_customer
FROM g LEFT JOIN s ON s.cohort_month = g.cohort_month
