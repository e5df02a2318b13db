-- Exact names held by at least two contact ids.
SELECT user_name, count(DISTINCT user_id) AS users
FROM user_details
WHERE user_name IS NOT NULL
GROUP BY user_name
HAVING count(DISTINCT user_id) >= 2
