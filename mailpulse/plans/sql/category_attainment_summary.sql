-- Scorecard rows, open targets met and mean percents per stored category.
SELECT campaign_category, count(*) AS campaigns,
       count(*) FILTER (WHERE campaign_open_positive) AS open_met,
       avg(campaign_actual_open_percent) AS avg_open_percent,
       avg(campaign_actual_click_percent) AS avg_click_percent
FROM {{campaign_scorecard}} AS s
GROUP BY campaign_category
