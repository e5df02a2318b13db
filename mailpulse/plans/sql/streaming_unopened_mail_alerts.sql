-- On-time status-1 sends without an on-time open in the next 48 hours, once both feeds have gone on for 72 hours.
WITH counted AS (
    SELECT feed, campaign_id, user_id, event_ts
    FROM (SELECT 'sent' AS feed, * FROM email_sent_events UNION ALL SELECT 'open', * FROM email_open_events) AS f
    WHERE event_status = 1 AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
      AND ingested_at <= event_ts + INTERVAL 24 HOUR
), seen AS (
    SELECT least((SELECT max(ingested_at) FROM email_sent_events), (SELECT max(ingested_at) FROM email_open_events)) AS until
)
SELECT DISTINCT campaign_id, user_id, event_ts AS sent_at
FROM counted AS m, seen
WHERE feed = 'sent' AND until >= event_ts + INTERVAL 72 HOUR
  AND NOT EXISTS (
      SELECT 1 FROM counted AS o
      WHERE o.feed = 'open' AND o.campaign_id = m.campaign_id AND o.user_id = m.user_id
        AND o.event_ts BETWEEN m.event_ts AND m.event_ts + INTERVAL 48 HOUR)
