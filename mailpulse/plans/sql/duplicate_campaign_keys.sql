-- Campaign ids stored in more than one catalogue row.
SELECT c.campaign_id, c.rows, c.distinct_names, c.rows - d.distinct_rows AS identical_repeats
FROM (SELECT campaign_id, count(*) AS rows, count(DISTINCT course_campaign_name) AS distinct_names
      FROM campaign_details GROUP BY campaign_id HAVING count(*) > 1) AS c
JOIN (SELECT campaign_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM campaign_details) AS x
      GROUP BY campaign_id) AS d
  ON c.campaign_id = d.campaign_id
