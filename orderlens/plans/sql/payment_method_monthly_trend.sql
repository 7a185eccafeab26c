SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(card_c) * 0.01 AS DECIMAL(18,2)) AS card_amount,
       CAST(sum(bank_c) * 0.01 AS DECIMAL(18,2)) AS bank_amount,
       CAST(sum(coupon_c) * 0.01 AS DECIMAL(18,2)) AS coupon_amount,
       CAST((sum(total_c) - sum(card_c) - sum(bank_c) - sum(coupon_c)) * 0.01 AS DECIMAL(18,2)) AS other_amount,
       CAST(sum(total_c) * 0.01 AS DECIMAL(18,2)) AS total_amount,
       CAST({rq('sum(card_c) * 10000', 'sum(total_c)')} * 0.01 AS DECIMAL(18,2)) AS card_share_pct,
       count(*) FILTER (WHERE used_coupon = 1) AS coupon_orders
FROM order_fact_cents WHERE order_date IS NOT NULL GROUP BY 1
