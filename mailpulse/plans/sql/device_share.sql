-- Audience per device type; contacts without one form a group that counts nothing.
SELECT campaign_id, user_device_type, CAST(sum(if(user_device_type IS NULL, 0, weight)) AS BIGINT) AS share
FROM {{_audience}} AS audience
GROUP BY ALL
