WITH done AS (
  SELECT * FROM order_fact_cents WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM done GROUP BY 1),
act AS (
  SELECT d.customer_id, c.cohort_month, d.total_c,
         CAST((year(d.order_date) - year(c.cohort_month)) * 12 + month(d.order_date) - month(c.cohort_month) AS INTEGER) AS period_number
  FROM done d JOIN c ON c.customer_id = d.customer_id),
g AS (SELECT cohort_month, period_number, count(DISTINCT customer_id) AS active, sum(total_c) AS rev_c FROM act GROUP BY 1, 2),
b AS (SELECT cohort_month, active AS size0, rev_c AS rev0 FROM g WHERE period_number = 0)
SELECT g.cohort_month, g.period_number, CAST(g.rev_c * 0.01 AS DECIMAL(18,2)) AS revenue_period,
       CAST(b.rev0 * 0.01 AS DECIMAL(18,2)) AS period0_revenue,
       CAST({rq('g.rev_c * 10000', 'b.rev0')} * 0.01 AS DECIMAL(18,2)) AS revenue_retention_pct,
       CAST({rq('g.active * 10000', 'b.size0')} * 0.01 AS DECIMAL(18,2)) AS retention_rate
FROM g JOIN b ON b.cohort_month = g.cohort_month
