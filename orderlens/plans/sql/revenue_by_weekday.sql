SELECT order_day_name, CAST(min(isodow(order_date)) AS INTEGER) AS weekday_number,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE is_completed) AS completed_orders,
       CAST(sum(total_c) * 0.01 AS DECIMAL(18,2)) AS revenue,
       CAST({rq('sum(total_c)', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_order_value
FROM order_fact_cents WHERE order_date IS NOT NULL GROUP BY order_day_name
