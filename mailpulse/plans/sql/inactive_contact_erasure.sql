-- Rows per table, and how many belong to contacts whose latest activity is over a year ago.
WITH inactive AS (
    SELECT user_id FROM user_details GROUP BY user_id HAVING min(user_last_activity) > 365
), rows_of AS (
    SELECT 'user_details' AS table_name, user_id FROM user_details
    UNION ALL SELECT 'planned_sends', user_id FROM planned_sends
    UNION ALL SELECT 'email_' || feed || '_events', user_id FROM {{_feeds}} AS f
)
SELECT table_name, count(*) AS rows_before,
       count(i.user_id) FILTER (WHERE table_name IN ('user_details', 'planned_sends')) AS rows_removed,
       count(i.user_id) FILTER (WHERE table_name NOT IN ('user_details', 'planned_sends')) AS rows_anonymized
FROM rows_of r LEFT JOIN inactive i ON r.user_id = i.user_id
GROUP BY table_name
