-- Distinct (id, name, e-mail) with the id_name key.
SELECT CAST(user_id AS VARCHAR) || '_' || user_name AS user_details_key, user_id, user_name, user_email
FROM (SELECT DISTINCT user_id, user_name, user_email FROM user_details) AS i
