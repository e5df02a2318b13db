-- Distinct device types numbered in binary order, NULL first.
SELECT CAST(row_number() OVER (ORDER BY d NULLS FIRST) AS INTEGER) AS device_key, d AS device_type
FROM (SELECT DISTINCT user_device_type AS d FROM user_details) AS devices
