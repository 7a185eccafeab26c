SELECT payment_category, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(amount), 0) * 0.01 AS DECIMAL(18,2)) AS amount_usd,
       count(*) FILTER (WHERE amount < 0) AS negative_payments,
       CAST({rq('count(*) * 10000', 'sum(count(*)) OVER ()')} * 0.01 AS DECIMAL(18,2)) AS share_pct
FROM stg_payments GROUP BY payment_category
