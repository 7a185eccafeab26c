WITH v AS (
  SELECT id, first_name, last_name, count(*) AS rows, max(ingested_at) AS last_loaded_at
  FROM raw_customers WHERE id IS NOT NULL GROUP BY id, first_name, last_name),
p AS (SELECT id, count(*) AS variants, max(last_loaded_at) AS latest FROM v GROUP BY id)
SELECT v.id AS customer_id, v.first_name, v.last_name, v.rows, v.last_loaded_at,
       coalesce(v.last_loaded_at = p.latest, false) AS is_latest
FROM v JOIN p ON p.id = v.id WHERE p.variants >= 2
