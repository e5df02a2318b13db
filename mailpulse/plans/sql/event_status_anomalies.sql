-- Rows per feed and status where the status is NULL or not 0 or 1.
SELECT feed, event_status, count(*) AS rows
FROM {{_feeds}} AS f
WHERE event_status IS NULL OR event_status NOT IN (0, 1)
GROUP BY 1, 2
