WITH m AS (
  SELECT order_year, order_month, count(*) AS total_orders,
         count(*) FILTER (WHERE is_completed) AS completed_orders,
         count(*) FILTER (WHERE is_returned) AS returned_orders,
         count(DISTINCT customer_id) AS unique_customers,
         sum(total_c) AS rev_c, sum(coupon_c) AS coupon_c,
         count(*) FILTER (WHERE used_credit_card = 1) AS orders_with_credit_card,
         count(*) FILTER (WHERE used_coupon = 1) AS orders_with_coupon
  FROM order_fact_cents WHERE order_date IS NOT NULL GROUP BY order_year, order_month),
a AS (
  SELECT CAST(year(first_order_date) AS INTEGER) AS y, CAST(month(first_order_date) AS INTEGER) AS mo,
         count(*) AS new_customers
  FROM customer_dimension_cents WHERE first_order_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(m.order_year AS VARCHAR) || '-' || lpad(CAST(m.order_month AS VARCHAR), 2, '0') AS period,
       m.order_year, m.order_month, total_orders, completed_orders, returned_orders, unique_customers,
       CAST(rev_c * 0.01 AS DECIMAL(18,2)) AS total_revenue,
       CAST(rev_c AS DOUBLE) / 100 / total_orders AS avg_order_value,
       CAST(coupon_c * 0.01 AS DECIMAL(18,2)) AS total_coupon_used,
       CAST({rq('completed_orders * 10000', 'total_orders')} * 0.01 AS DECIMAL(18,2)) AS completion_rate_pct,
       orders_with_credit_card, orders_with_coupon, a.new_customers,
       CAST(coalesce({rq('rev_c', 'unique_customers')}, 0) * 0.01 AS DECIMAL(18,2)) AS customer_ltv_estimate
FROM m LEFT JOIN a ON a.y = m.order_year AND a.mo = m.order_month
