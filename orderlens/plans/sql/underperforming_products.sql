WITH s AS (SELECT product_id, sum(quantity) AS units, count(DISTINCT order_id) AS orders,
                  sum(quantity * unit_price_cents * (1.0 - coalesce(discount_rate, 0)) / 100) AS revenue
           FROM order_lines GROUP BY product_id),
v AS (SELECT product_id, count(DISTINCT event_id) AS views FROM site_events WHERE event_type = 'product_view' GROUP BY product_id)
SELECT product_id, product_name, category, is_active, coalesce(units, 0) AS units, coalesce(orders, 0) AS orders,
       coalesce(revenue, 0) AS revenue, coalesce(views, 0) AS product_views,
       CASE WHEN views > 0 THEN coalesce(orders, 0) / views ELSE 0 END AS orders_per_view,
       rank() OVER (PARTITION BY category, is_active ORDER BY coalesce(units, 0)) AS weakness_rank
FROM products LEFT JOIN s USING (product_id) LEFT JOIN v USING (product_id)
