-- Teams numbered in the order in which exports brought them up.
WITH teams AS (
    SELECT digital_marketing_team AS t, min(exported_at) AS first_seen, max(exported_at) AS last_seen
    FROM campaign_exports GROUP BY digital_marketing_team
)
SELECT CAST(row_number() OVER (ORDER BY first_seen, t NULLS FIRST) AS INTEGER) AS marketing_key, t AS team_value,
       upper(t) AS digital_marketing_team,
       upper(string_split(regexp_replace(t, '_+$', ''), '_')[2]) AS marketing_place, first_seen, last_seen
FROM teams
