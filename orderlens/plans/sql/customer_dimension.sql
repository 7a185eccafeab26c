SELECT customer_id, first_name, last_name, full_name, first_name_clean, last_name_clean,
       total_orders, completed_orders, first_order_date, last_order_date, days_since_last_order,
       CAST(total_c * 0.01 AS DECIMAL(18,2)) AS total_spent_usd,
       CAST(coalesce(avg_c, 0) * 0.01 AS DECIMAL(18,2)) AS avg_order_value_usd,
       payment_methods_used,
       CAST(card_c * 0.01 AS DECIMAL(18,2)) AS spent_credit_card,
       CAST(bank_c * 0.01 AS DECIMAL(18,2)) AS spent_bank_transfer,
       CAST(coupon_c * 0.01 AS DECIMAL(18,2)) AS spent_coupon,
       customer_segment, customer_status
FROM customer_dimension_cents
