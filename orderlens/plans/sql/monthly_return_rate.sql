SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE is_returned) AS returned_orders,
       CAST({rq('count(*) FILTER (WHERE is_returned) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS return_rate_pct,
       CAST(coalesce(sum(total_c) FILTER (WHERE is_returned), 0) * 0.01 AS DECIMAL(18,2)) AS returned_revenue
FROM order_fact_cents WHERE order_date IS NOT NULL GROUP BY 1
