-- Trailing seven-day open percent per normalized team and UTC day.
WITH daily AS (
    SELECT upper(regexp_replace(digital_marketing_team, '^\s+|\s+$', '', 'g')) AS team,
           CAST(timezone('UTC', event_ts) AS DATE) AS day,
           count(event_status) AS n, count(*) FILTER (WHERE event_status = 1) AS o
    FROM email_open_events
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT d.team, d.day, sum(w.n) AS open_rows_7d, sum(w.o) AS opens_7d,
       CASE WHEN sum(w.n) = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * sum(w.o) / sum(w.n) END AS open_percent_7d
FROM daily d
JOIN daily w ON d.team IS NOT DISTINCT FROM w.team AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY d.team, d.day
