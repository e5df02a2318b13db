-- Campaigns reached, opened, clicked and unsubscribed per recipient, and the last open.
SELECT user_id,
       count(DISTINCT CASE WHEN feed = 'sent' AND event_status = 1 THEN campaign_id END) AS campaigns_sent,
       count(DISTINCT CASE WHEN feed = 'open' AND event_status = 1 THEN campaign_id END) AS campaigns_opened,
       count(DISTINCT CASE WHEN feed = 'click' AND event_status = 1 THEN campaign_id END) AS campaigns_clicked,
       count(DISTINCT CASE WHEN feed = 'unsubscribe' AND event_status = 1 THEN campaign_id END) AS campaigns_unsubscribed,
       max(CASE WHEN feed = 'open' AND event_status = 1 THEN event_ts END) AS last_open_at
FROM {{_feeds}} AS f
WHERE user_id IS NOT NULL
GROUP BY user_id
