-- Recipients sent more than three mails in one Monday-based UTC week.
SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', event_ts) AS DATE)) AS DATE) AS week_start, count(*) AS sends
FROM email_sent_events
WHERE event_status = 1 AND user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 3
