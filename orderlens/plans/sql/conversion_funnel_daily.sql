WITH e AS (SELECT DATE '1970-01-01' + CAST(epoch_us(event_ts) // 86400000000 AS INTEGER) AS event_date,
                  visitor_id, event_type, order_id FROM site_events)
SELECT event_date, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (WHERE event_type = 'product_view') AS product_viewers,
       count(DISTINCT visitor_id) FILTER (WHERE event_type = 'add_to_cart') AS cart_adders,
       count(DISTINCT visitor_id) FILTER (WHERE event_type = 'checkout') AS checkout_starters,
       count(DISTINCT visitor_id) FILTER (WHERE event_type = 'purchase') AS purchasers,
       count(DISTINCT order_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM e GROUP BY event_date
