SELECT id AS order_id, user_id AS customer_id, order_date, status AS order_status,
       CAST(order_date AS TIMESTAMP) AS order_date_ts,
       coalesce(status = 'completed', false) AS is_completed,
       coalesce(status IN ('returned', 'return_pending'), false) AS is_returned
FROM raw_orders
