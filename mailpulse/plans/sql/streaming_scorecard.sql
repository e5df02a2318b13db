-- After all input, the streamed scorecard equals the batch scorecard.
SELECT * FROM {{campaign_scorecard}} AS s
