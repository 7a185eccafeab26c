SELECT customer_id, customer_name, recency_days, frequency_orders,
       CAST(monetary_c * 0.01 AS DECIMAL(18,2)) AS monetary_total,
       r AS recency_score, f AS frequency_score, m AS monetary_score,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_score
FROM rfm_scored
