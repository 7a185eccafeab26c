WITH v AS (SELECT DISTINCT ON (customer_id, updated_at) customer_id, first_name, last_name, updated_at
           FROM customer_updates)
SELECT customer_id, first_name, last_name, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM v
