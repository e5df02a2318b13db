-- Open and click percents per stored contact device type.
SELECT user_device_type, open_rows, opens,
       CASE WHEN open_rows = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * opens / open_rows END AS open_percent,
       click_rows, clicks,
       CASE WHEN click_rows = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * clicks / click_rows END AS click_percent
FROM (
    SELECT u.user_device_type,
           count(*) FILTER (WHERE e.feed = 'open' AND e.event_status IS NOT NULL) AS open_rows,
           count(*) FILTER (WHERE e.feed = 'open' AND e.event_status = 1) AS opens,
           count(*) FILTER (WHERE e.feed = 'click' AND e.event_status IS NOT NULL) AS click_rows,
           count(*) FILTER (WHERE e.feed = 'click' AND e.event_status = 1) AS clicks
    FROM (SELECT 'open' AS feed, user_id, event_status FROM email_open_events
          UNION ALL SELECT 'click', user_id, event_status FROM email_click_events) AS e
    JOIN (SELECT DISTINCT user_id, user_device_type FROM user_details) u ON e.user_id = u.user_id
    GROUP BY u.user_device_type
) AS c
