WITH g AS (
  SELECT order_year, order_quarter, count(DISTINCT order_id) AS orders, sum(total_c) AS rev_c
  FROM order_fact_cents WHERE order_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(rev_c) OVER (ORDER BY order_year, order_quarter) AS prev_c FROM g)
SELECT order_year, order_quarter, orders, CAST(rev_c * 0.01 AS DECIMAL(18,2)) AS revenue,
       CAST(prev_c * 0.01 AS DECIMAL(18,2)) AS prev_revenue,
       CAST({rq('(rev_c - prev_c) * 10000', 'prev_c')} * 0.01 AS DECIMAL(18,2)) AS growth_pct
FROM l
