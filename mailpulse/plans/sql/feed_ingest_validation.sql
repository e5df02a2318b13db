-- Feed rows per validation reason: the first problem found, or ok.
SELECT feed,
       CASE WHEN campaign_id IS NULL OR course_campaign_name IS NULL THEN 'missing_campaign'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN event_status IS NULL OR event_status NOT IN (0, 1) THEN 'bad_status'
            ELSE 'ok' END AS reason,
       count(*) AS rows
FROM {{_feeds}} AS f
GROUP BY 1, 2
