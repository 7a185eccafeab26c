WITH g AS (
  SELECT product_id, sum(quantity * unit_price_cents * (1 - coalesce(discount_rate, 0)) / 100.0) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
  FROM order_lines GROUP BY product_id
  ORDER BY revenue DESC, product_id ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY g.revenue DESC, g.product_id ASC) AS INTEGER) AS revenue_rank,
       g.product_id, p.product_name, p.category, g.units, g.orders, g.revenue
FROM g LEFT JOIN products p ON p.product_id = g.product_id
