WITH done AS (
  SELECT * FROM order_fact_cents WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM done GROUP BY 1),
act AS (
  SELECT d.customer_id, d.total_c, CAST(date_trunc('month', d.order_date) AS DATE) AS order_month,
         (year(d.order_date) - year(c.cohort_month)) * 12 + month(d.order_date) - month(c.cohort_month) AS period_number
  FROM done d JOIN c ON c.customer_id = d.customer_id)
SELECT order_month,
       count(DISTINCT customer_id) FILTER (WHERE period_number = 0) AS new_customers,
       CAST(coalesce(sum(total_c) FILTER (WHERE period_number = 0), 0) * 0.01 AS DECIMAL(18,2)) AS new_revenue,
       count(DISTINCT customer_id) FILTER (WHERE period_number > 0) AS returning_customers,
       CAST(coalesce(sum(total_c) FILTER (WHERE period_number > 0), 0) * 0.01 AS DECIMAL(18,2)) AS returning_revenue
FROM act GROUP BY order_month
