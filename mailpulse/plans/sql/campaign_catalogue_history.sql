-- Catalogue versions with the exports they first appeared in and had gone by.
WITH dates AS (
    SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS n, lead(exported_at) OVER (ORDER BY exported_at) AS following
    FROM (SELECT DISTINCT exported_at FROM campaign_exports) AS d
), runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY campaign_id, course_campaign_name, campaign_agenda, campaign_category, campaign_agenda_sent,
                     campaign_agenda_open, campaign_agenda_click, campaign_agenda_unsubscribe, digital_marketing_team,
                     course_campaign_start_date, course_campaign_end_date, marketing_product
        ORDER BY n) AS run
    FROM (SELECT DISTINCT * FROM campaign_exports) AS e JOIN dates USING (exported_at)
)
SELECT * EXCLUDE (run) FROM (
    SELECT * EXCLUDE (exported_at, n, following), min(exported_at) AS valid_from,
           CASE WHEN bool_and(following IS NOT NULL) THEN max(following) END AS valid_to
    FROM runs GROUP BY ALL
) AS grouped
