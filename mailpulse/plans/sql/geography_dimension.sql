-- Distinct (country, state, time zone) with the country_state key.
SELECT user_country || '_' || user_state AS "user", user_country, user_state, user_timezone
FROM (SELECT DISTINCT user_country, user_state, user_timezone FROM user_details) AS g
