-- Rows over a day late, worst delay and rows without event time, per feed.
WITH kinds AS (SELECT * FROM (VALUES ('sent'), ('open'), ('click'), ('unsubscribe')) AS t(feed)),
c AS (
    SELECT feed,
           count(*) FILTER (WHERE event_ts IS NOT NULL AND epoch_us(ingested_at) - epoch_us(event_ts) > 86400000000) AS late_rows,
           CAST(max(CASE WHEN event_ts IS NOT NULL THEN floor((epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000.0) END) AS BIGINT) AS max_delay_seconds,
           count(*) FILTER (WHERE event_ts IS NULL) AS rows_without_event_ts
    FROM {{_feeds}} AS f
    GROUP BY feed
)
SELECT kinds.feed, coalesce(c.late_rows, 0) AS late_rows, c.max_delay_seconds,
       coalesce(c.rows_without_event_ts, 0) AS rows_without_event_ts
FROM kinds LEFT JOIN c ON kinds.feed = c.feed
