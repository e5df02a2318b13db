-- Successful sends and opens per normalized team and UTC month.
SELECT team, month, sends, opens, CASE WHEN sends = 0 THEN NULL ELSE CAST(opens AS DOUBLE) / sends END AS opens_per_send
FROM (
    SELECT upper(regexp_replace(digital_marketing_team, '^\s+|\s+$', '', 'g')) AS team,
           CAST(date_trunc('month', CAST(timezone('UTC', event_ts) AS DATE)) AS DATE) AS month,
           count(*) FILTER (WHERE feed = 'sent' AND event_status = 1) AS sends,
           count(*) FILTER (WHERE feed = 'open' AND event_status = 1) AS opens
    FROM (SELECT 'sent' AS feed, * FROM email_sent_events UNION ALL SELECT 'open', * FROM email_open_events) AS f
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
) AS c
