-- Catalogue rows with their sent rate and whether the sent target was met.
WITH rate AS (
    SELECT campaign_id, course_campaign_name,
           CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS pct,
           CAST(sum(event_status) AS BIGINT) AS total
    FROM email_sent_events
    GROUP BY campaign_id, course_campaign_name
)
SELECT c.*,
       CAST(c.campaign_id AS VARCHAR) || '_' || c.course_campaign_name AS campaign_result_key,
       r.pct AS campaign_actual_sent_percent,
       r.total AS campaign_actual_sent,
       coalesce(r.pct >= c.campaign_agenda_sent, false) AS campaign_sent_positive
FROM campaign_details c
JOIN rate r ON c.campaign_id = r.campaign_id AND c.course_campaign_name = r.course_campaign_name
