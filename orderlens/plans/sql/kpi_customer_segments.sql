SELECT customer_segment, count(*) AS total_customers,
       CAST({rq('sum(total_c)', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_customer_value,
       CAST(sum(total_c) * 0.01 AS DECIMAL(18,2)) AS segment_revenue,
       CAST({rq('count(*) * 10000', 'sum(count(*)) OVER ()')} * 0.01 AS DECIMAL(18,2)) AS customer_percentage,
       count(*) FILTER (WHERE customer_status = 'Active') AS active_count,
       count(*) FILTER (WHERE customer_status = 'Churned') AS churned_count,
       count(*) FILTER (WHERE customer_status = 'Never Ordered') AS never_ordered_count
FROM customer_dimension_cents GROUP BY customer_segment
