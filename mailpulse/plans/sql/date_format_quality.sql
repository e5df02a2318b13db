-- Text date values per source column and format.
WITH v AS (
    SELECT 'campaign_details.course_campaign_start_date' AS source, course_campaign_start_date AS value FROM campaign_details
    UNION ALL SELECT 'campaign_details.course_campaign_end_date', course_campaign_end_date FROM campaign_details
    UNION ALL SELECT 'email_sent_events.campaign_date', campaign_date FROM email_sent_events
    UNION ALL SELECT 'email_open_events.campaign_date', campaign_date FROM email_open_events
    UNION ALL SELECT 'email_click_events.campaign_date', campaign_date FROM email_click_events
    UNION ALL SELECT 'email_unsubscribe_events.campaign_date', campaign_date FROM email_unsubscribe_events
)
SELECT source,
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_full_match(value, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'slash'
            WHEN regexp_full_match(value, '\s*') THEN 'empty'
            ELSE 'other' END AS format,
       count(*) AS rows
FROM v
GROUP BY 1, 2
