WITH base AS (
  SELECT order_id, r.u AS user_id, r.d AS order_date, r.s AS status
  FROM (SELECT id AS order_id,
               arg_max({'u': user_id, 'd': order_date, 's': status}, (ingested_at, coalesce(status, ''))) AS r
        FROM raw_orders WHERE id IS NOT NULL GROUP BY id)),
u AS (
  SELECT order_id, arg_max(status, (changed_at, received_at, status)) AS new_status, max(changed_at) AS changed_at
  FROM order_status_updates
  WHERE status IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
    AND order_id IN (SELECT order_id FROM base)
  GROUP BY order_id)
SELECT b.order_id, b.user_id, b.order_date, coalesce(u.new_status, b.status) AS status,
       u.changed_at AS status_changed_at
FROM base b LEFT JOIN u ON u.order_id = b.order_id
