WITH d AS (SELECT id AS order_id, min(order_date) AS od FROM raw_orders
           WHERE id IS NOT NULL AND order_date IS NOT NULL GROUP BY id),
o AS (SELECT l.order_id, count(*) AS lines, sum(l.quantity) AS units,
             sum(l.quantity * l.unit_price_cents * (1 - coalesce(l.discount_rate, 0)) / 100.0) AS value
      FROM order_lines l GROUP BY l.order_id)
SELECT CAST(date_trunc('month', d.od) AS DATE) AS order_month, count(*) AS orders,
       avg(o.lines) AS avg_lines, avg(o.units) AS avg_units, avg(o.value) AS avg_basket_value
FROM o JOIN d ON d.order_id = o.order_id GROUP BY 1
