-- User rows with the three keys on full keys, one row per input row.
SELECT u.*,
       u.user_country || '_' || u.user_state AS "user",
       d.device_key,
       CAST(u.user_id AS VARCHAR) || '_' || u.user_name AS user_details_key
FROM user_details u
LEFT JOIN {{device_dimension}} AS d ON u.user_device_type IS NOT DISTINCT FROM d.device_type
