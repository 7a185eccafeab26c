SELECT customer_id, CAST(total_c * 0.01 AS DECIMAL(18,2)) AS total_spent_usd,
       CAST({rq('sum_c', 'n_c')} * 0.01 AS DECIMAL(18,2)) AS avg_order_value_usd,
       payment_methods_used,
       CAST(card_c * 0.01 AS DECIMAL(18,2)) AS spent_credit_card,
       CAST(bank_c * 0.01 AS DECIMAL(18,2)) AS spent_bank_transfer,
       CAST(coupon_c * 0.01 AS DECIMAL(18,2)) AS spent_coupon
FROM customer_spend_cents
