-- Who opened the campaigns that met their open target: one row per campaign, recipient and contact entry.
-- weight: the recipient's opens, times the campaign's scorecard rows that met the target.
WITH met AS (
    SELECT campaign_id, count(*) AS times FROM {{campaign_scorecard}} AS card WHERE campaign_open_positive GROUP BY campaign_id
), opened AS (
    SELECT campaign_id, user_id, count(*) AS opens FROM email_open_events GROUP BY campaign_id, user_id
)
SELECT campaign_id, user_device_type, user_state, opens * times AS weight
FROM opened JOIN met USING (campaign_id) JOIN user_details USING (user_id)
