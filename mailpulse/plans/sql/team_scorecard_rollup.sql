-- Scorecard rows and targets met per normalized team.
SELECT upper(regexp_replace(digital_marketing_team, '^\s+|\s+$', '', 'g')) AS team,
       count(*) AS campaigns,
       count(*) FILTER (WHERE campaign_sent_positive) AS sent_met,
       count(*) FILTER (WHERE campaign_open_positive) AS open_met,
       count(*) FILTER (WHERE campaign_click_positive) AS click_met,
       count(*) FILTER (WHERE campaign_unsubscribe_positive) AS unsubscribe_met,
       count(*) FILTER (WHERE campaign_sent_positive AND campaign_open_positive AND campaign_click_positive
                        AND campaign_unsubscribe_positive) AS all_met
FROM {{campaign_scorecard}} AS s
GROUP BY 1
