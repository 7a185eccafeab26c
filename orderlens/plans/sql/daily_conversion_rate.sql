WITH e AS (SELECT DATE '1970-01-01' + CAST(epoch_us(event_ts) // 86400000000 AS INTEGER) AS event_date,
                  visitor_id, event_type FROM site_events),
v AS (SELECT event_date, visitor_id, bool_or(event_type IN ('page_view', 'product_view')) AS browse,
             bool_or(event_type = 'purchase') AS buy FROM e GROUP BY 1, 2)
SELECT event_date, count(*) AS browsing_visitors, count(*) FILTER (WHERE buy) AS buyers,
       CAST({rq('count(*) FILTER (WHERE buy) * 10000', 'count(*)')} * 0.01 AS DECIMAL(18,2)) AS conversion_rate_pct
FROM v WHERE browse GROUP BY event_date
