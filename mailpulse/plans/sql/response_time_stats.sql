-- Response minute statistics per feed and campaign.
SELECT feed, campaign_id, count(*) AS responses,
       min(user_response_time) AS min_minutes, max(user_response_time) AS max_minutes,
       avg(user_response_time) AS mean_minutes,
       CAST(quantile_cont(user_response_time, 0.5) AS DOUBLE) AS median_minutes
FROM {{_feeds}} AS f
WHERE campaign_id IS NOT NULL AND user_response_time >= 0
GROUP BY feed, campaign_id
