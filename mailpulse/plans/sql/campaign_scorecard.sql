-- One row per catalogue row whose key has rows in all four feeds, with the
-- four results against their targets.
WITH sent AS (
    SELECT campaign_id, course_campaign_name,
           CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS pct,
           CAST(sum(event_status) AS BIGINT) AS total
    FROM email_sent_events
    GROUP BY campaign_id, course_campaign_name
),
open AS (
    SELECT campaign_id, course_campaign_name,
           CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS pct,
           CAST(sum(event_status) AS BIGINT) AS total
    FROM email_open_events
    GROUP BY campaign_id, course_campaign_name
),
click AS (
    SELECT campaign_id, course_campaign_name,
           CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS pct,
           CAST(sum(event_status) AS BIGINT) AS total
    FROM email_click_events
    GROUP BY campaign_id, course_campaign_name
),
unsubscribe AS (
    SELECT campaign_id, course_campaign_name,
           CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS pct,
           CAST(sum(event_status) AS BIGINT) AS total
    FROM email_unsubscribe_events
    GROUP BY campaign_id, course_campaign_name
)
SELECT sent.pct AS campaign_actual_sent_percent, sent.total AS campaign_actual_sent, coalesce(sent.pct >= c.campaign_agenda_sent, false) AS campaign_sent_positive,
       open.pct AS campaign_actual_open_percent, open.total AS campaign_actual_open, coalesce(open.pct >= c.campaign_agenda_open, false) AS campaign_open_positive,
       click.pct AS campaign_actual_click_percent, click.total AS campaign_actual_click, coalesce(click.pct >= c.campaign_agenda_click, false) AS campaign_click_positive,
       c.*,
       CAST(c.campaign_id AS VARCHAR) || '_' || c.course_campaign_name AS campaign_result_key,
       unsubscribe.pct AS campaign_actual_unsubscribe_percent, unsubscribe.total AS campaign_actual_unsubscribe, coalesce(unsubscribe.pct < c.campaign_agenda_unsubscribe, false) AS campaign_unsubscribe_positive
FROM campaign_details c
JOIN sent ON c.campaign_id = sent.campaign_id AND c.course_campaign_name = sent.course_campaign_name
JOIN open ON c.campaign_id = open.campaign_id AND c.course_campaign_name = open.course_campaign_name
JOIN click ON c.campaign_id = click.campaign_id AND c.course_campaign_name = click.course_campaign_name
JOIN unsubscribe ON c.campaign_id = unsubscribe.campaign_id AND c.course_campaign_name = unsubscribe.course_campaign_name
