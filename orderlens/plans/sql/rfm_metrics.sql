SELECT customer_id, customer_name, customer_segment, customer_status, recency_days, first_order_date,
       last_order_date, frequency_orders, frequency_months_active,
       CAST(monetary_c * 0.01 AS DECIMAL(18,2)) AS monetary_total,
       CAST({rq('monetary_c', 'n_rows')} * 0.01 AS DECIMAL(18,2)) AS monetary_avg_order,
       customer_lifespan_days, coupon_usage_count, high_value_orders, last_activity_month,
       CAST(card_c * 0.01 AS DECIMAL(18,2)) AS total_credit_card,
       CAST(coupon_c * 0.01 AS DECIMAL(18,2)) AS total_coupon_value
FROM rfm_metrics_base
