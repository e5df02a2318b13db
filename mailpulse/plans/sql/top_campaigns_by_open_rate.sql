-- The ten distinct campaign results with the highest open percent.
SELECT CAST(row_number() OVER (ORDER BY campaign_actual_open_percent DESC, campaign_actual_open DESC NULLS LAST,
                                     campaign_result_key) AS INTEGER) AS rank,
       campaign_result_key, campaign_actual_open_percent, campaign_actual_open
FROM (SELECT DISTINCT campaign_result_key, campaign_actual_open_percent, campaign_actual_open
      FROM {{campaign_scorecard}} AS s
      WHERE campaign_actual_open_percent IS NOT NULL) AS d
ORDER BY rank
LIMIT 10
