SELECT rfm_segment, action_priority, count(*) AS customers_count,
       CAST({rq('count(*) * 10000', 'sum(count(*)) OVER ()')} * 0.01 AS DECIMAL(18,2)) AS customers_percentage,
       CAST({rq('sum(monetary_c)', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS avg_monetary_value,
       CAST(sum(monetary_c) * 0.01 AS DECIMAL(18,2)) AS total_segment_value,
       CAST({rq('sum(frequency_orders) * 10', 'count(*)')} * 0.1 AS DECIMAL(18,1)) AS avg_frequency,
       CAST({rq('sum(recency_days) * 10', 'count(*)')} * 0.1 AS DECIMAL(18,1)) AS avg_recency_days,
       CAST({rq('sum(score_tenths)', 'count(*)')} * 0.1 AS DECIMAL(18,1)) AS avg_value_score,
       CAST({rq('sum(customer_lifespan_days) * 10', 'count(*)')} * 0.1 AS DECIMAL(18,1)) AS avg_lifespan_days,
       CAST({rq('sum(coupon_usage_count) * 10', 'count(*)')} * 0.1 AS DECIMAL(18,1)) AS avg_coupon_usage,
       CAST({rq('sum(high_value_orders) * 10000', 'sum(frequency_orders)')} * 0.01 AS DECIMAL(18,2)) AS high_value_order_rate
FROM rfm_segmented GROUP BY rfm_segment, action_priority
