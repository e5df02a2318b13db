-- Status-1 opens per stored device type and latency bucket.
SELECT u.user_device_type,
       CASE WHEN e.user_response_time < 15 THEN '<15m'
            WHEN e.user_response_time < 60 THEN '15m-1h'
            WHEN e.user_response_time < 360 THEN '1h-6h'
            WHEN e.user_response_time < 1440 THEN '6h-24h'
            ELSE '>=24h' END AS bucket,
       count(*) AS opens
FROM email_open_events e
JOIN (SELECT DISTINCT user_id, user_device_type FROM user_details) u ON e.user_id = u.user_id
WHERE e.event_status = 1 AND e.user_response_time >= 0
GROUP BY 1, 2
