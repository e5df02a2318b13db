-- Events dated outside their campaign's start and end, per feed and key.
WITH parsed AS (
    SELECT campaign_id, course_campaign_name,
           CASE WHEN regexp_full_match(course_campaign_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(course_campaign_start_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(course_campaign_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(course_campaign_start_date, '%m/%d/%Y') AS DATE) END AS s,
           CASE WHEN regexp_full_match(course_campaign_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(course_campaign_end_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(course_campaign_end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(course_campaign_end_date, '%m/%d/%Y') AS DATE) END AS e
    FROM campaign_details
    WHERE campaign_id IS NOT NULL AND course_campaign_name IS NOT NULL
), windows AS (
    SELECT campaign_id, course_campaign_name, min(s) AS s, min(e) AS e
    FROM parsed
    GROUP BY campaign_id, course_campaign_name
    HAVING count(s) = count(*) AND count(e) = count(*) AND min(s) = max(s) AND min(e) = max(e)
)
SELECT f.feed, CAST(f.campaign_id AS VARCHAR) || '_' || f.course_campaign_name AS campaign_result_key,
       count(*) FILTER (WHERE CAST(timezone('UTC', f.event_ts) AS DATE) < w.s) AS before_start,
       count(*) FILTER (WHERE CAST(timezone('UTC', f.event_ts) AS DATE) > w.e) AS after_end
FROM {{_feeds}} AS f
JOIN windows w ON f.campaign_id = w.campaign_id AND f.course_campaign_name = w.course_campaign_name
WHERE f.event_ts IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE CAST(timezone('UTC', f.event_ts) AS DATE) < w.s) > 0
    OR count(*) FILTER (WHERE CAST(timezone('UTC', f.event_ts) AS DATE) > w.e) > 0
