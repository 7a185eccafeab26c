WITH v AS (SELECT DISTINCT ON (customer_id, updated_at) customer_id, first_name, last_name,
                  epoch_us(updated_at) AS t, updated_at FROM customer_updates),
o AS (SELECT id AS order_id, user_id AS customer_id, order_date,
             epoch_us(CAST(order_date + 1 AS TIMESTAMP)) AS cutoff
      FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL)
SELECT o.order_id, o.customer_id, o.order_date, v.first_name, v.last_name, v.updated_at AS version_valid_from
FROM o ASOF LEFT JOIN v ON o.customer_id = v.customer_id AND o.cutoff > v.t
