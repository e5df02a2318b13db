-- Per recipient, on-time status-1 opens and clicks split into sessions at gaps over 30 minutes.
WITH e AS (
    SELECT user_id, campaign_id, event_ts FROM email_open_events
    WHERE event_status = 1 AND event_ts IS NOT NULL AND user_id IS NOT NULL
      AND epoch_us(ingested_at) - epoch_us(event_ts) <= 86400000000
    UNION ALL
    SELECT user_id, campaign_id, event_ts FROM email_click_events
    WHERE event_status = 1 AND event_ts IS NOT NULL AND user_id IS NOT NULL
      AND epoch_us(ingested_at) - epoch_us(event_ts) <= 86400000000
), g AS (
    SELECT *, CASE WHEN epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)) > 1800000000
                   THEN 1 ELSE 0 END AS new_session
    FROM e
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_no
    FROM g
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT campaign_id) AS campaigns
FROM s
GROUP BY user_id, session_no
