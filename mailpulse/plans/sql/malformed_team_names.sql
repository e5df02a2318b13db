-- Stored team values not of the form REGION_PLACE_UNIT.
SELECT digital_marketing_team, count(*) AS campaign_rows
FROM campaign_details
WHERE digital_marketing_team IS NULL OR NOT regexp_full_match(digital_marketing_team, '[A-Z]+_[A-Z]+_[A-Z]+')
GROUP BY digital_marketing_team
