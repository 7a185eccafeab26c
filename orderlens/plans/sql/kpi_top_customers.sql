WITH g AS (
  SELECT customer_id, customer_name, customer_segment, sum(total_c) AS rev_c, count(*) AS n,
         count(DISTINCT order_id) AS orders_count, max(order_date) AS last_order_date
  FROM order_fact_cents WHERE customer_name IS NOT NULL GROUP BY 1, 2, 3
  ORDER BY rev_c DESC, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST LIMIT 5)
SELECT customer_name || ' (ID: ' || CAST(customer_id AS VARCHAR) || ')' AS customer_label, customer_id,
       customer_segment, orders_count, CAST(rev_c * 0.01 AS DECIMAL(18,2)) AS revenue,
       CAST({rq('rev_c', 'n')} * 0.01 AS DECIMAL(18,2)) AS aov, last_order_date
FROM g
