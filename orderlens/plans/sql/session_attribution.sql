WITH e AS (SELECT DISTINCT ON (event_id) event_id, visitor_id, event_type, event_ts, page_url, referrer, order_id
           FROM site_events),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                       OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
sess AS (
  SELECT visitor_id, sid,
         arg_min({'p': regexp_extract(page_url, '^[^?]*', 0)}, (event_ts, event_id)).p AS entry_page,
         arg_min({'r': referrer}, (event_ts, event_id)).r AS referrer,
         bool_or(event_type = 'purchase') AS converted
  FROM s GROUP BY visitor_id, sid),
t AS (SELECT order_id, max(total_c) AS total_c FROM order_fact_cents WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (SELECT DISTINCT visitor_id, sid, order_id FROM s WHERE event_type = 'purchase' AND order_id IS NOT NULL),
ps AS (SELECT b.visitor_id, b.sid, count(*) AS n, sum(t.total_c) AS rev_c
       FROM b LEFT JOIN t ON t.order_id = b.order_id GROUP BY 1, 2)
SELECT sess.entry_page, sess.referrer, count(*) AS sessions, count(*) FILTER (WHERE converted) AS converted_sessions,
       CAST(coalesce(sum(ps.n), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(ps.rev_c), 0) * 0.01 AS DECIMAL(18,2)) AS revenue,
       CAST({rq('count(*) FILTER (WHERE converted) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS conversion_rate_pct
FROM sess LEFT JOIN ps ON ps.visitor_id = sess.visitor_id AND ps.sid = sess.sid
GROUP BY sess.entry_page, sess.referrer
