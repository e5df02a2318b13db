-- Rows, distinct rows and exact repeats per feed.
WITH kinds AS (SELECT * FROM (VALUES ('sent'), ('open'), ('click'), ('unsubscribe')) AS t(feed)),
c AS (
    SELECT feed, sum(n) AS rows, count(*) AS distinct_rows
    FROM (SELECT feed, campaign_id, course_campaign_name, user_id, user_name, campaign_date, digital_marketing_team,
                 event_status, event_type, marketing_product, user_response_time, event_ts, ingested_at, count(*) AS n
          FROM {{_feeds}} AS f GROUP BY ALL) AS d
    GROUP BY feed
)
SELECT kinds.feed, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, coalesce(c.distinct_rows, 0) AS distinct_rows,
       CAST(coalesce(c.rows, 0) - coalesce(c.distinct_rows, 0) AS BIGINT) AS repeated_rows
FROM kinds LEFT JOIN c ON kinds.feed = c.feed
