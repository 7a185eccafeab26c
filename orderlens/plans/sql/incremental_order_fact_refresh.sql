SELECT order_id, customer_id, order_date, order_status, customer_segment, customer_status,
       CAST(total_c * 0.01 AS DECIMAL(18,2)) AS total_order_amount, payment_count, order_value_segment
FROM order_fact_cents
