-- One pass over all feed rows: rows, status sum and status count per kind and campaign key.
SELECT feed AS kind, campaign_id, course_campaign_name, count(*) AS rows,
       CAST(sum(event_status) AS BIGINT) AS status_sum, count(event_status) AS status_count
FROM {{_feeds}} AS f
GROUP BY 1, 2, 3
