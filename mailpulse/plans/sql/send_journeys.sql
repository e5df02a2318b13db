-- Delivered mails with the first open, click and unsubscribe that happened from then until the next mail of the same campaign.
WITH mails AS (
    SELECT campaign_id, user_id, event_ts AS sent_at,
           lead(event_ts) OVER (PARTITION BY campaign_id, user_id ORDER BY event_ts) AS next_at
    FROM (SELECT DISTINCT campaign_id, user_id, event_ts FROM email_sent_events
          WHERE event_status = 1 AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL) AS d
)
SELECT m.campaign_id, m.user_id, m.sent_at,
       min(e.event_ts) FILTER (WHERE e.feed = 'open') AS opened_at,
       min(e.event_ts) FILTER (WHERE e.feed = 'click') AS clicked_at,
       min(e.event_ts) FILTER (WHERE e.feed = 'unsubscribe') AS unsubscribed_at
FROM mails m LEFT JOIN {{_feeds}} AS e
  ON e.campaign_id = m.campaign_id AND e.user_id = m.user_id AND e.event_status = 1 AND e.feed <> 'sent'
 AND e.event_ts >= m.sent_at AND (m.next_at IS NULL OR e.event_ts < m.next_at)
GROUP BY m.campaign_id, m.user_id, m.sent_at
