-- Catalogue keys missing from at least one feed.
WITH keys AS (
    SELECT DISTINCT CAST(campaign_id AS VARCHAR) || '_' || course_campaign_name AS k FROM campaign_details
), present AS (
    SELECT DISTINCT feed, CAST(campaign_id AS VARCHAR) || '_' || course_campaign_name AS k FROM {{_feeds}} AS f
)
SELECT k AS campaign_result_key,
       k IN (SELECT k FROM present WHERE feed = 'sent' AND k IS NOT NULL) AS in_sent,
       k IN (SELECT k FROM present WHERE feed = 'open' AND k IS NOT NULL) AS in_open,
       k IN (SELECT k FROM present WHERE feed = 'click' AND k IS NOT NULL) AS in_click,
       k IN (SELECT k FROM present WHERE feed = 'unsubscribe' AND k IS NOT NULL) AS in_unsubscribe
FROM keys
WHERE k IS NOT NULL
  AND NOT (k IN (SELECT k FROM present WHERE feed = 'sent' AND k IS NOT NULL)
       AND k IN (SELECT k FROM present WHERE feed = 'open' AND k IS NOT NULL)
       AND k IN (SELECT k FROM present WHERE feed = 'click' AND k IS NOT NULL)
       AND k IN (SELECT k FROM present WHERE feed = 'unsubscribe' AND k IS NOT NULL))
