SELECT order_id, customer_id, order_date, order_status, is_completed, is_returned,
       customer_name, customer_segment, customer_status,
       CAST(total_c * 0.01 AS DECIMAL(18,2)) AS total_order_amount, payment_count,
       CAST(card_c * 0.01 AS DECIMAL(18,2)) AS amount_credit_card,
       CAST(bank_c * 0.01 AS DECIMAL(18,2)) AS amount_bank_transfer,
       CAST(coupon_c * 0.01 AS DECIMAL(18,2)) AS amount_coupon,
       payment_methods_used, used_coupon, used_credit_card,
       order_year, order_month, order_day, order_day_name, order_quarter, order_value_segment
FROM order_fact_cents
