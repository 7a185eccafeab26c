SELECT count(DISTINCT id) AS customer_count,
       CASE WHEN count(DISTINCT id) < 100 THEN 'below' ELSE 'ok' END AS status
FROM raw_customers
