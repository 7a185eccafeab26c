WITH f AS (SELECT order_date, total_c FROM order_fact_cents WHERE order_date IS NOT NULL),
s AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS revenue_date FROM f),
d AS (SELECT order_date, sum(total_c) AS rev_c FROM f GROUP BY 1)
SELECT s.revenue_date, CAST(coalesce(d.rev_c, 0) * 0.01 AS DECIMAL(18,2)) AS daily_revenue,
       CASE WHEN coalesce(d.rev_c, 0) < 100000 THEN 'below' WHEN coalesce(d.rev_c, 0) > 10000000 THEN 'above'
            ELSE 'ok' END AS status
FROM s LEFT JOIN d ON d.order_date = s.revenue_date
