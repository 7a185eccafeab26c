WITH l AS (SELECT DISTINCT ON (line_id) order_id, CAST(quantity AS HUGEINT) * unit_price_cents
                  * (10000 - CAST(round(coalesce(discount_rate, 0) * 10000) AS HUGEINT)) AS parts FROM order_lines),
ls AS (SELECT order_id, sum({rq('parts', '10000')}) AS ordered FROM l GROUP BY order_id),
ps AS (SELECT order_id, coalesce(sum(amount), 0) AS paid FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY order_id),
ids AS (SELECT id AS order_id FROM raw_orders UNION SELECT order_id FROM order_lines UNION SELECT order_id FROM raw_payments)
SELECT i.order_id, coalesce(ordered, 0)::BIGINT AS ordered_cents, coalesce(paid, 0)::BIGINT AS paid_cents,
       (coalesce(paid, 0) - coalesce(ordered, 0))::BIGINT AS difference_cents,
       CASE WHEN i.order_id NOT IN (SELECT id FROM raw_orders WHERE id IS NOT NULL) THEN 'unknown order'
            WHEN ls.order_id IS NULL THEN 'no lines' WHEN ps.order_id IS NULL THEN 'unpaid' WHEN paid = ordered THEN 'settled'
            WHEN paid < ordered THEN 'underpaid' ELSE 'overpaid' END AS result
FROM ids i LEFT JOIN ls USING (order_id) LEFT JOIN ps USING (order_id) WHERE i.order_id IS NOT NULL
