-- Per (campaign_id, name) of the click feed: key, truncated percent and total.
SELECT campaign_id,
       course_campaign_name,
       CAST(campaign_id AS VARCHAR) || '_' || course_campaign_name AS campaign_result_key,
       CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS campaign_actual_click_percent,
       CAST(sum(event_status) AS BIGINT) AS campaign_actual_click
FROM email_click_events
GROUP BY campaign_id, course_campaign_name
