-- Successful sends strictly after a recipient's first unsubscribe.
SELECT s.user_id, sup.first_unsubscribed_at, count(*) AS sends_after, count(DISTINCT s.campaign_id) AS campaigns_after
FROM email_sent_events s
JOIN {{suppression_list}} AS sup ON s.user_id = sup.user_id
WHERE s.event_status = 1 AND s.event_ts > sup.first_unsubscribed_at
GROUP BY s.user_id, sup.first_unsubscribed_at
