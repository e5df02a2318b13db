-- Points above (positive) or below each target per scorecard row, the weakest gap and targets met.
SELECT campaign_result_key, campaign_id, course_campaign_name, digital_marketing_team,
       campaign_actual_sent_percent - campaign_agenda_sent AS sent_gap,
       campaign_actual_open_percent - campaign_agenda_open AS open_gap,
       campaign_actual_click_percent - campaign_agenda_click AS click_gap,
       campaign_agenda_unsubscribe - campaign_actual_unsubscribe_percent AS unsubscribe_gap,
       least(campaign_actual_sent_percent - campaign_agenda_sent, campaign_actual_open_percent - campaign_agenda_open,
             campaign_actual_click_percent - campaign_agenda_click,
             campaign_agenda_unsubscribe - campaign_actual_unsubscribe_percent) AS nearest_gap,
       CAST(campaign_sent_positive AS INTEGER) + CAST(campaign_open_positive AS INTEGER)
         + CAST(campaign_click_positive AS INTEGER) + CAST(campaign_unsubscribe_positive AS INTEGER) AS targets_met
FROM {{campaign_scorecard}} AS s
