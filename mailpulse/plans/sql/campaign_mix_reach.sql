-- Contacts reached per month and campaign, and how many of them the campaign with most reach days reached too.
-- Exact counts; the report's sketches are exact up to 65,536 contacts.
WITH days AS (
    SELECT DISTINCT campaign_id, user_id, CAST(timezone('UTC', event_ts) AS DATE) AS day
    FROM email_sent_events
    WHERE event_status = 1 AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month, campaign_id, user_id FROM days
), busiest AS (
    SELECT campaign_id FROM days GROUP BY 1 ORDER BY count(DISTINCT day) DESC, campaign_id LIMIT 1
), theirs AS (
    SELECT month, user_id FROM months WHERE campaign_id = (SELECT campaign_id FROM busiest)
)
SELECT m.month, m.campaign_id, count(*) AS reached, count(t.user_id) AS also_b, count(*) - count(t.user_id) AS not_b
FROM months AS m LEFT JOIN theirs AS t USING (month, user_id)
GROUP BY 1, 2
