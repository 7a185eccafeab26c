WITH e AS (SELECT DISTINCT ON (event_id) event_id, visitor_id, customer_id, event_type, event_ts FROM site_events),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                       OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT visitor_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       bool_or(event_type = 'purchase') AS converted, min(customer_id) AS customer_id
FROM s GROUP BY visitor_id, sid
