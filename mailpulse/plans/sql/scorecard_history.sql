-- For each day with new rows of a campaign, its results from all rows that had arrived by then.
WITH arrived AS (
    SELECT feed, campaign_id, course_campaign_name, event_status, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM {{_feeds}} AS f
), days AS (SELECT DISTINCT campaign_id, course_campaign_name, day FROM arrived
), results AS (
    SELECT d.day, d.campaign_id, d.course_campaign_name, a.feed, CAST(sum(event_status) AS BIGINT) AS total,
           CAST(trunc(CAST(sum(event_status) AS DOUBLE) / count(event_status) * 100) AS INTEGER) AS pct
    FROM days d JOIN arrived a ON a.campaign_id = d.campaign_id AND a.course_campaign_name = d.course_campaign_name AND a.day <= d.day
    GROUP BY ALL
)
SELECT s.day AS as_of_date,
       s.pct AS campaign_actual_sent_percent, s.total AS campaign_actual_sent, coalesce(s.pct >= c.campaign_agenda_sent, false) AS campaign_sent_positive,
       o.pct AS campaign_actual_open_percent, o.total AS campaign_actual_open, coalesce(o.pct >= c.campaign_agenda_open, false) AS campaign_open_positive,
       k.pct AS campaign_actual_click_percent, k.total AS campaign_actual_click, coalesce(k.pct >= c.campaign_agenda_click, false) AS campaign_click_positive,
       c.*, c.campaign_id || '_' || c.course_campaign_name AS campaign_result_key,
       u.pct AS campaign_actual_unsubscribe_percent, u.total AS campaign_actual_unsubscribe, coalesce(u.pct < c.campaign_agenda_unsubscribe, false) AS campaign_unsubscribe_positive
FROM campaign_details c
JOIN results s ON s.feed = 'sent' AND s.campaign_id = c.campaign_id AND s.course_campaign_name = c.course_campaign_name
JOIN results o ON o.feed = 'open' AND o.campaign_id = c.campaign_id AND o.course_campaign_name = c.course_campaign_name AND o.day = s.day
JOIN results k ON k.feed = 'click' AND k.campaign_id = c.campaign_id AND k.course_campaign_name = c.course_campaign_name AND k.day = s.day
JOIN results u ON u.feed = 'unsubscribe' AND u.campaign_id = c.campaign_id AND u.course_campaign_name = c.course_campaign_name AND u.day = s.day
