-- Recipients with a status-1 unsubscribe, first time and campaigns.
SELECT user_id, min(event_ts) AS first_unsubscribed_at, count(DISTINCT campaign_id) AS campaigns
FROM email_unsubscribe_events
WHERE event_status = 1 AND user_id IS NOT NULL
GROUP BY user_id
