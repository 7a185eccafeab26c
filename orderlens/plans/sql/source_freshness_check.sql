WITH n AS (
  SELECT 'raw_customers' AS source_name, (SELECT max(ingested_at) FROM raw_customers) AS newest_loaded_at, 1440 AS lim, 'error' AS severity
  UNION ALL SELECT 'raw_orders', (SELECT max(ingested_at) FROM raw_orders), 360, 'warn'
  UNION ALL SELECT 'raw_payments', (SELECT max(ingested_at) FROM raw_payments), 120, 'error'),
a AS (SELECT *, (epoch_us(TIMESTAMP '2025-07-01 08:00:00') - epoch_us(newest_loaded_at)) // 60000000 AS age FROM n)
SELECT source_name, newest_loaded_at, CAST(age AS BIGINT) AS age_minutes, CAST(lim AS BIGINT) AS max_delay_minutes,
       severity, CASE WHEN age <= lim THEN 'pass' ELSE severity END AS status
FROM a
