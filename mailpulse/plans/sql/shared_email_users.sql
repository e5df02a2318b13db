-- Normalized addresses held by at least two contact ids.
SELECT email, count(DISTINCT user_id) AS users
FROM (SELECT lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')) AS email, user_id FROM user_details) AS e
WHERE email IS NOT NULL AND email <> ''
GROUP BY email
HAVING count(DISTINCT user_id) >= 2
