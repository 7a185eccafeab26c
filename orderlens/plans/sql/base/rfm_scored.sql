SELECT *,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS INTEGER) AS r,
  CAST(ntile(5) OVER (ORDER BY frequency_orders ASC, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS INTEGER) AS f,
  CAST(ntile(5) OVER (ORDER BY monetary_c ASC, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS INTEGER) AS m
FROM rfm_metrics_base
