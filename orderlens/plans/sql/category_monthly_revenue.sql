WITH d AS (SELECT id AS order_id, min(order_date) AS od FROM raw_orders
           WHERE id IS NOT NULL AND order_date IS NOT NULL GROUP BY id)
SELECT CAST(date_trunc('month', d.od) AS DATE) AS order_month, p.category, count(*) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       sum(l.quantity * l.unit_price_cents * (1 - coalesce(l.discount_rate, 0)) / 100.0) AS revenue
FROM order_lines l JOIN d ON d.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2
