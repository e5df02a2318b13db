-- Opens of each campaign against the usual open rate of its recipients' groups.
WITH contacts AS (
    SELECT user_id, user_device_type AS device, floor(user_last_activity / 90) AS band FROM user_details
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_last_activity NULLS LAST, user_device_type NULLS LAST) = 1
), judged AS (
    SELECT campaign_id, event_status, avg(event_status) OVER (PARTITION BY device, band) AS usual
    FROM email_open_events JOIN contacts USING (user_id)
    WHERE event_status IN (0, 1) AND campaign_id IS NOT NULL
)
SELECT campaign_id, count(*) AS open_rows, CAST(sum(event_status) AS BIGINT) AS opens, sum(usual) AS expected_opens,
       CASE WHEN sum(usual) > 0 THEN sum(event_status) / sum(usual) END AS open_index
FROM judged GROUP BY campaign_id
