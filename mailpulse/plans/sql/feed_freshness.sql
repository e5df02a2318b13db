-- Latest event and arrival per feed, rows, and rows that arrived in the feed's last 24 hours.
WITH f AS (SELECT * FROM {{_feeds}} AS x),
latest AS (SELECT feed, max(event_ts) AS e, max(ingested_at) AS a, count(*) AS n FROM f GROUP BY feed),
kinds AS (SELECT * FROM (VALUES ('sent'), ('open'), ('click'), ('unsubscribe')) AS t(feed))
SELECT kinds.feed, latest.e AS latest_event_ts, latest.a AS latest_ingested_at, coalesce(latest.n, 0) AS rows,
       (SELECT count(*) FROM f WHERE f.feed = kinds.feed AND epoch_us(f.ingested_at) > epoch_us(latest.a) - 86400000000) AS rows_last_day
FROM kinds LEFT JOIN latest ON kinds.feed = latest.feed
