-- Distinct status-1 recipients per campaign and funnel stage.
SELECT campaign_id, sent_users, opened_users, clicked_users, unsubscribed_users,
       CASE WHEN opened_users = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * clicked_users / opened_users END AS click_to_open_percent
FROM (
    SELECT campaign_id,
           count(DISTINCT CASE WHEN feed = 'sent' AND event_status = 1 THEN user_id END) AS sent_users,
           count(DISTINCT CASE WHEN feed = 'open' AND event_status = 1 THEN user_id END) AS opened_users,
           count(DISTINCT CASE WHEN feed = 'click' AND event_status = 1 THEN user_id END) AS clicked_users,
           count(DISTINCT CASE WHEN feed = 'unsubscribe' AND event_status = 1 THEN user_id END) AS unsubscribed_users
    FROM {{_feeds}} AS f
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id
) AS c
