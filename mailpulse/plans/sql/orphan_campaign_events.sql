-- Event rows whose (campaign_id, name) pair matches no catalogue row.
SELECT f.feed, f.campaign_id, f.course_campaign_name, count(*) AS rows
FROM {{_feeds}} AS f
WHERE NOT EXISTS (SELECT 1 FROM campaign_details c
                  WHERE c.campaign_id = f.campaign_id AND c.course_campaign_name = f.course_campaign_name)
GROUP BY 1, 2, 3
