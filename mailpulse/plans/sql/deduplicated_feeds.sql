-- Distinct rows of each feed, tagged with the feed.
SELECT DISTINCT * FROM {{_feeds}} AS f
