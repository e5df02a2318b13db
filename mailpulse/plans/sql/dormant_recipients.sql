-- Recipients sent at least five campaigns with no status-1 open.
SELECT user_id, count(DISTINCT campaign_id) AS campaigns_sent
FROM email_sent_events
WHERE event_status = 1 AND user_id IS NOT NULL AND campaign_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM email_open_events WHERE event_status = 1 AND user_id IS NOT NULL)
GROUP BY user_id
HAVING count(DISTINCT campaign_id) >= 5
