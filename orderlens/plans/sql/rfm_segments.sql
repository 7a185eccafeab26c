SELECT customer_id, customer_name, r AS recency_score, f AS frequency_score, m AS monetary_score,
       rfm_score, rfm_segment, action_priority, CAST(score_tenths * 0.1 AS DECIMAL(18,1)) AS customer_value_score
FROM rfm_segmented
