WITH ids AS (SELECT DISTINCT id AS customer_id FROM raw_customers WHERE id IS NOT NULL),
u AS (SELECT DISTINCT ON (customer_id) customer_id, first_name, last_name FROM customer_updates ORDER BY customer_id, updated_at DESC),
r AS (SELECT DISTINCT ON (id) id AS customer_id, first_name, last_name FROM raw_customers
      ORDER BY id, ingested_at DESC, first_name NULLS LAST, last_name NULLS LAST),
o AS (SELECT DISTINCT id AS order_id, user_id AS customer_id FROM raw_orders),
q AS (SELECT customer_id, category, sum(quantity) AS units FROM order_lines JOIN products USING (product_id) JOIN o USING (order_id)
      WHERE category IS NOT NULL GROUP BY ALL),
f AS (SELECT DISTINCT ON (customer_id) customer_id, category AS favourite_category FROM q ORDER BY customer_id, units DESC, category),
e AS (SELECT DISTINCT ON (event_id) event_id, visitor_id, customer_id, event_type, event_ts FROM site_events),
g AS (SELECT *, CASE WHEN epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS fresh
      FROM e WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
s AS (SELECT min(customer_id) AS customer_id, bool_or(event_type = 'purchase') AS converted, max(event_ts) AS ended FROM n GROUP BY visitor_id, sid),
v AS (SELECT customer_id, count(*) AS visits, count(*) FILTER (WHERE converted) AS converted_visits, max(ended) AS last_visit_at FROM s GROUP BY customer_id)
SELECT customer_id, CASE WHEN u.customer_id IS NULL THEN r.first_name ELSE u.first_name END AS first_name,
       CASE WHEN u.customer_id IS NULL THEN r.last_name ELSE u.last_name END AS last_name,
       coalesce(total_orders, 0) AS total_orders, last_order_date, CAST(coalesce(total_c, 0) * 0.01 AS DECIMAL(18,2)) AS total_spent_usd,
       CASE WHEN total_c >= 5000 THEN 'High Value' WHEN total_c >= 2000 THEN 'Medium Value' WHEN total_c > 0 THEN 'Low Value'
            ELSE 'No Purchase' END AS customer_segment,
       CASE WHEN last_order_date IS NULL THEN 'Never Ordered' WHEN DATE '2025-07-01' - last_order_date <= 30 THEN 'Active'
            WHEN DATE '2025-07-01' - last_order_date <= 90 THEN 'At Risk' ELSE 'Churned' END AS customer_status,
       favourite_category, coalesce(visits, 0) AS visits, coalesce(converted_visits, 0) AS converted_visits, last_visit_at
FROM ids JOIN r USING (customer_id) LEFT JOIN u USING (customer_id) LEFT JOIN customer_order_stats USING (customer_id)
LEFT JOIN customer_spend_cents USING (customer_id) LEFT JOIN f USING (customer_id) LEFT JOIN v USING (customer_id)
