-- Contact ids exported in at least two differing versions.
SELECT user_id, count(*) AS versions, sum(n) AS rows
FROM (SELECT user_id, user_name, user_email, user_country, user_state, user_timezone, user_last_activity,
             user_device_type, count(*) AS n
      FROM user_details GROUP BY ALL) AS v
GROUP BY user_id
HAVING count(*) >= 2
