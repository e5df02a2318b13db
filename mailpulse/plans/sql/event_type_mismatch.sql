-- Rows per feed and stored label whose event_type disagrees with the feed.
SELECT feed, event_type, count(*) AS rows
FROM {{_feeds}} AS f
WHERE event_type IS NULL OR lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) <> feed
GROUP BY 1, 2
