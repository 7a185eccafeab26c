SELECT id AS payment_id, order_id, payment_method, amount,
       CAST(amount * 0.01 AS DECIMAL(18,2)) AS amount_usd,
       CASE WHEN payment_method = 'credit_card' THEN 'card_payment'
            WHEN payment_method = 'bank_transfer' THEN 'bank_payment'
            WHEN payment_method IN ('coupon', 'gift_card') THEN 'promotional_payment'
            ELSE 'other' END AS payment_category
FROM raw_payments
