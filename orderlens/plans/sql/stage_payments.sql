SELECT * FROM stg_payments
