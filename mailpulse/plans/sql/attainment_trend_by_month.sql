-- Scorecard rows and open and click targets met per campaign start month.
SELECT CAST(date_trunc('month', CASE
            WHEN regexp_full_match(course_campaign_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(course_campaign_start_date, '%Y-%m-%d')
            WHEN regexp_full_match(course_campaign_start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(course_campaign_start_date, '%m/%d/%Y')
       END) AS DATE) AS start_month,
       count(*) AS campaigns,
       count(*) FILTER (WHERE campaign_open_positive) AS open_met,
       count(*) FILTER (WHERE campaign_click_positive) AS click_met
FROM {{campaign_scorecard}} AS s
GROUP BY 1
