WITH top AS (
  SELECT customer_id, full_name, total_orders, total_c
  FROM customer_dimension_cents WHERE total_c > 0
  ORDER BY total_c DESC, customer_id ASC NULLS FIRST, full_name ASC NULLS FIRST LIMIT 10)
SELECT CAST(rank() OVER (ORDER BY total_c DESC) AS INTEGER) AS spend_rank, customer_id, full_name,
       total_orders, CAST(total_c * 0.01 AS DECIMAL(18,2)) AS total_spent_usd,
       CAST({rq('total_c', 'total_orders')} * 0.01 AS DECIMAL(18,2)) AS avg_spend_per_order
FROM top
