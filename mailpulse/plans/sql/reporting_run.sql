-- Row counts of the seven outputs of a reporting run.
SELECT 'scorecard' AS output, count(*) AS row_count FROM {{campaign_scorecard}} AS a
UNION ALL SELECT 'audience_report', count(*) FROM {{campaign_scorecard}} AS card WHERE campaign_id IN (SELECT campaign_id FROM {{_audience}} AS audience)
UNION ALL SELECT 'geography_dimension', count(*) FROM {{geography_dimension}} AS c
UNION ALL SELECT 'device_dimension', count(*) FROM {{device_dimension}} AS d
UNION ALL SELECT 'identity_dimension', count(*) FROM {{identity_dimension}} AS e
UNION ALL SELECT 'keyed_users', count(*) FROM {{keyed_users}} AS f
UNION ALL SELECT 'team_dimension', count(*) FROM {{team_dimension}} AS g
