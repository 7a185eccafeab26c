WITH o AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         (epoch_us(ingested_at) - epoch_us(CAST(order_date AS TIMESTAMP))) // 3600000000 AS delay_hours
  FROM raw_orders WHERE order_date IS NOT NULL)
SELECT order_month, count(*) AS rows, count(*) FILTER (WHERE delay_hours > 48) AS late_rows,
       CAST({rq('count(*) FILTER (WHERE delay_hours > 48) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS late_pct,
       CAST(max(delay_hours) AS BIGINT) AS max_delay_hours
FROM o GROUP BY order_month
