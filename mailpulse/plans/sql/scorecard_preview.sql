-- The first 20 scorecard rows in a fixed order, numbered.
WITH top AS (
    SELECT * FROM {{campaign_scorecard}} AS s
    ORDER BY campaign_id, course_campaign_name, campaign_actual_sent_percent NULLS FIRST, campaign_actual_sent NULLS FIRST,
             campaign_sent_positive, campaign_actual_open_percent NULLS FIRST, campaign_actual_open NULLS FIRST,
             campaign_open_positive, campaign_actual_click_percent NULLS FIRST, campaign_actual_click NULLS FIRST,
             campaign_click_positive, campaign_agenda NULLS FIRST, campaign_category NULLS FIRST,
             campaign_agenda_sent NULLS FIRST, campaign_agenda_open NULLS FIRST, campaign_agenda_click NULLS FIRST,
             campaign_agenda_unsubscribe NULLS FIRST, digital_marketing_team NULLS FIRST,
             course_campaign_start_date NULLS FIRST, course_campaign_end_date NULLS FIRST, marketing_product NULLS FIRST,
             campaign_result_key NULLS FIRST, campaign_actual_unsubscribe_percent NULLS FIRST,
             campaign_actual_unsubscribe NULLS FIRST, campaign_unsubscribe_positive
    LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY campaign_id, course_campaign_name, campaign_actual_sent_percent NULLS FIRST,
             campaign_actual_sent NULLS FIRST, campaign_sent_positive, campaign_actual_open_percent NULLS FIRST,
             campaign_actual_open NULLS FIRST, campaign_open_positive, campaign_actual_click_percent NULLS FIRST,
             campaign_actual_click NULLS FIRST, campaign_click_positive, campaign_agenda NULLS FIRST,
             campaign_category NULLS FIRST, campaign_agenda_sent NULLS FIRST, campaign_agenda_open NULLS FIRST,
             campaign_agenda_click NULLS FIRST, campaign_agenda_unsubscribe NULLS FIRST,
             digital_marketing_team NULLS FIRST, course_campaign_start_date NULLS FIRST,
             course_campaign_end_date NULLS FIRST, marketing_product NULLS FIRST, campaign_result_key NULLS FIRST,
             campaign_actual_unsubscribe_percent NULLS FIRST, campaign_actual_unsubscribe NULLS FIRST,
             campaign_unsubscribe_positive) AS INTEGER) AS preview_rank,
       *
FROM top
