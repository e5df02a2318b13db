-- Catalogue rows with their open rate and whether the open target was met.
WITH rate AS (
    SELECT campaign_id, course_campaign_name,
           CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS pct,
           CAST(sum(event_status) AS BIGINT) AS total
    FROM email_open_events
    GROUP BY campaign_id, course_campaign_name
)
SELECT c.*,
       CAST(c.campaign_id AS VARCHAR) || '_' || c.course_campaign_name AS campaign_result_key,
       r.pct AS campaign_actual_open_percent,
       r.total AS campaign_actual_open,
       coalesce(r.pct >= c.campaign_agenda_open, false) AS campaign_open_positive
FROM campaign_details c
JOIN rate r ON c.campaign_id = r.campaign_id AND c.course_campaign_name = r.course_campaign_name
