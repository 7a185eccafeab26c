SELECT 'No data found in customer cohorts' AS test_failure_reason, CAST(0 AS BIGINT) AS report_rows
WHERE NOT EXISTS (SELECT 1 FROM order_fact_cents
                  WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL)
