-- Rows naming unknown contacts, distinct unknown ids and rows with no contact, per feed.
WITH f AS (SELECT * FROM {{_feeds}} AS x),
kinds AS (SELECT * FROM (VALUES ('sent'), ('open'), ('click'), ('unsubscribe')) AS t(feed)),
known AS (SELECT DISTINCT user_id FROM user_details WHERE user_id IS NOT NULL),
c AS (
    SELECT f.feed,
           count(*) FILTER (WHERE f.user_id IS NOT NULL AND k.user_id IS NULL) AS unknown_user_rows,
           count(DISTINCT CASE WHEN f.user_id IS NOT NULL AND k.user_id IS NULL THEN f.user_id END) AS unknown_users,
           count(*) FILTER (WHERE f.user_id IS NULL) AS null_user_rows
    FROM f LEFT JOIN known k ON f.user_id = k.user_id
    GROUP BY f.feed
)
SELECT kinds.feed, coalesce(c.unknown_user_rows, 0) AS unknown_user_rows, coalesce(c.unknown_users, 0) AS unknown_users,
       coalesce(c.null_user_rows, 0) AS null_user_rows
FROM kinds LEFT JOIN c ON kinds.feed = c.feed
