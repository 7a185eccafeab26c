WITH done AS (
  SELECT * FROM order_fact_cents WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM done GROUP BY 1)
SELECT d.order_id, d.customer_id, c.cohort_month,
       CAST(date_trunc('month', d.order_date) AS DATE) AS order_month,
       CAST((year(d.order_date) - year(c.cohort_month)) * 12 + month(d.order_date) - month(c.cohort_month) AS INTEGER) AS period_number,
       CAST(d.total_c * 0.01 AS DECIMAL(18,2)) AS total_order_amount
FROM done d JOIN c ON c.customer_id = d.customer_id
