-- Deliverable addresses with their recent mails, and whether they may be mailed again.
WITH holders AS (
    SELECT DISTINCT lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')) AS email, user_id FROM user_details
), last AS (SELECT max(event_ts) AS as_of FROM email_sent_events
), recent AS (
    SELECT s.user_id, count(*) AS n FROM email_sent_events s, last
    WHERE s.event_status = 1 AND s.event_ts <= as_of AND s.event_ts > as_of - INTERVAL 7 DAY GROUP BY s.user_id
), totals AS (
    SELECT email, min(user_id) AS user_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS sends_7d,
           bool_or(user_id IN (SELECT user_id FROM email_unsubscribe_events WHERE event_status = 1 AND user_id IS NOT NULL)) AS gone
    FROM holders LEFT JOIN recent USING (user_id)
    WHERE regexp_full_match(email, '[^@\s]+@[^@\s]+')
    GROUP BY email
)
SELECT email, user_id, sends_7d, CASE WHEN gone THEN 'unsubscribed' WHEN sends_7d > 3 THEN 'capped' ELSE 'mail' END AS decision
FROM totals
