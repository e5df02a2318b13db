-- Contacts of each team by whole days until they unsubscribed, with those still there at risk up to the last event.
WITH used AS (
    SELECT feed, upper(regexp_replace(digital_marketing_team, '^\s+|\s+$', '', 'g')) AS team, user_id, event_ts
    FROM (SELECT 'sent' AS feed, * FROM email_sent_events UNION ALL SELECT 'unsubscribe', * FROM email_unsubscribe_events) AS f
    WHERE event_status = 1 AND user_id IS NOT NULL AND event_ts IS NOT NULL
), joined AS (
    SELECT team, user_id, min(event_ts) AS since FROM used WHERE feed = 'sent' GROUP BY 1, 2
), stays AS (
    SELECT j.team, j.user_id, j.since, min(u.event_ts) AS until
    FROM joined AS j LEFT JOIN used AS u
      ON u.feed = 'unsubscribe' AND u.team IS NOT DISTINCT FROM j.team AND u.user_id = j.user_id AND u.event_ts >= j.since
    GROUP BY 1, 2, 3
), days AS (
    SELECT team, until IS NOT NULL AS has_left,
           CAST((epoch_us(coalesce(until, (SELECT max(event_ts) FROM used))) - epoch_us(since)) // 86400000000 AS INTEGER) AS day
    FROM stays
), counts AS (
    SELECT d.team, d.day, (SELECT count(*) FROM days AS o WHERE o.team IS NOT DISTINCT FROM d.team AND o.day >= d.day) AS at_risk,
           count(*) AS leavers
    FROM days AS d WHERE has_left GROUP BY 1, 2
)
SELECT team, day, at_risk, leavers, product(1 - leavers / at_risk) OVER (PARTITION BY team ORDER BY day) AS staying_share FROM counts
