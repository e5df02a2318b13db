-- The scorecard job returns the campaign scorecard.
SELECT * FROM {{campaign_scorecard}} AS s
