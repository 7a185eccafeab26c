WITH ends AS (SELECT last_day(m) AS as_of FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS m)),
c AS (SELECT DISTINCT id FROM raw_customers WHERE id IS NOT NULL),
latest AS (SELECT as_of, c.id, (SELECT max(order_date) FROM raw_orders o WHERE o.user_id = c.id AND o.order_date <= as_of) AS d FROM ends, c),
st AS (SELECT as_of, id, CASE WHEN d IS NULL THEN 'Never Ordered' WHEN as_of - d <= 30 THEN 'Active'
                              WHEN as_of - d <= 90 THEN 'At Risk' ELSE 'Churned' END AS customer_status FROM latest),
moves AS (SELECT *, lag(customer_status) OVER (PARTITION BY id ORDER BY as_of) AS before FROM st)
SELECT as_of, customer_status, count(*) AS customers,
       CASE WHEN as_of > DATE '2022-01-31' THEN count(*) FILTER (WHERE before != customer_status) END AS entered
FROM moves GROUP BY as_of, customer_status
