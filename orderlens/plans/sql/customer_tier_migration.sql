WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         sum(total_c) AS rev_c, count(*) AS n
  FROM order_fact_cents WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2),
c AS (
  SELECT *, sum(rev_c) OVER w AS cum_c, sum(n) OVER w AS cum_n
  FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (
  SELECT customer_id, order_month,
         CASE WHEN cum_c >= 50000 AND cum_n >= 5 THEN 'VIP' WHEN cum_c >= 20000 AND cum_n >= 3 THEN 'Premium'
              WHEN cum_c >= 5000 AND cum_n >= 2 THEN 'Regular' ELSE 'Basic' END AS to_tier
  FROM c),
l AS (SELECT *, lag(to_tier) OVER (PARTITION BY customer_id ORDER BY order_month) AS from_tier FROM t)
SELECT order_month, from_tier, to_tier, count(*) AS customers
FROM l WHERE from_tier IS NULL OR from_tier <> to_tier GROUP BY 1, 2, 3
