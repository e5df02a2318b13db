-- Open and click percents per product carried on the events.
SELECT marketing_product, open_rows, opens,
       CASE WHEN open_rows = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * opens / open_rows END AS open_percent,
       click_rows, clicks,
       CASE WHEN click_rows = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * clicks / click_rows END AS click_percent
FROM (
    SELECT marketing_product,
           count(*) FILTER (WHERE feed = 'open' AND event_status IS NOT NULL) AS open_rows,
           count(*) FILTER (WHERE feed = 'open' AND event_status = 1) AS opens,
           count(*) FILTER (WHERE feed = 'click' AND event_status IS NOT NULL) AS click_rows,
           count(*) FILTER (WHERE feed = 'click' AND event_status = 1) AS clicks
    FROM (SELECT 'open' AS feed, marketing_product, event_status FROM email_open_events
          UNION ALL SELECT 'click', marketing_product, event_status FROM email_click_events) AS f
    GROUP BY marketing_product
) AS c
