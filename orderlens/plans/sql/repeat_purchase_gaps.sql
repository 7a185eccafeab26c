WITH o AS (
  SELECT DISTINCT user_id AS customer_id, id AS order_id, order_date FROM raw_orders
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL),
g AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS FIRST) AS gap,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC NULLS LAST) AS back
  FROM o)
SELECT customer_id, count(*) AS completed_orders,
       CAST({rq('(max(order_date) - min(order_date)) * 10', 'count(*) - 1')} * 0.1 AS DECIMAL(18,1)) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, CAST(max(gap) FILTER (WHERE back = 1) AS INTEGER) AS last_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
