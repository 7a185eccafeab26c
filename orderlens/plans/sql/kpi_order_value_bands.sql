WITH t AS (SELECT count(DISTINCT order_id) AS all_orders FROM order_fact_cents)
SELECT order_value_segment, count(DISTINCT customer_id) AS customers_in_segment,
       count(DISTINCT order_id) AS orders_count,
       CAST(sum(total_c) * 0.01 AS DECIMAL(18,2)) AS segment_revenue,
       CAST({rq('sum(total_c)', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_order_value,
       CAST({rq('count(DISTINCT order_id) * 10000', 'max(t.all_orders)')} * 0.01 AS DECIMAL(18,2)) AS orders_percentage,
       CAST({rq('count(*) FILTER (WHERE is_completed) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS completion_rate
FROM order_fact_cents, t GROUP BY order_value_segment
