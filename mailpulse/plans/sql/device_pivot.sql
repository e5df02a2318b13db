-- Device shares cross-tabbed into tablet, mobile and laptop.
SELECT campaign_id,
       CAST(sum(share) FILTER (WHERE user_device_type = 'tablet') AS BIGINT) AS tablet,
       CAST(sum(share) FILTER (WHERE user_device_type = 'mobile') AS BIGINT) AS mobile,
       CAST(sum(share) FILTER (WHERE user_device_type = 'laptop') AS BIGINT) AS laptop
FROM {{device_share}} AS d
GROUP BY campaign_id
