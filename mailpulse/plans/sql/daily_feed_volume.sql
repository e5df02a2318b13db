-- Rows and status-1 rows per feed and UTC day.
SELECT feed, CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE event_status = 1) AS positive_rows
FROM {{_feeds}} AS f
GROUP BY 1, 2
