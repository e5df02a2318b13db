-- Every feed row with the keys of its team and of its contact's latest version.
WITH teams AS (
    SELECT team, CAST(row_number() OVER (ORDER BY team NULLS FIRST) AS INTEGER) AS marketing_key
    FROM (SELECT DISTINCT digital_marketing_team AS team FROM campaign_details)
), contacts AS (
    SELECT u.*, d.device_key
    FROM user_details u
    LEFT JOIN {{device_dimension}} AS d ON u.user_device_type IS NOT DISTINCT FROM d.device_type
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY user_last_activity NULLS LAST, user_device_type NULLS LAST, user_name NULLS LAST,
                 user_country NULLS LAST, user_state NULLS LAST
    )
)
SELECT e.feed, e.campaign_id, e.user_id, CAST(e.campaign_id AS VARCHAR) || '_' || e.course_campaign_name AS campaign_result_key,
       t.marketing_key, c.user_country || '_' || c.user_state AS "user", c.device_key,
       CAST(c.user_id AS VARCHAR) || '_' || c.user_name AS user_details_key,
       e.event_status, e.user_response_time, e.event_ts, e.ingested_at
FROM {{_feeds}} AS e
LEFT JOIN teams t ON e.digital_marketing_team IS NOT DISTINCT FROM t.team
LEFT JOIN contacts c ON e.user_id = c.user_id
