-- Active openers per cohort month of first successful send and months since.
WITH cohorts AS (
    SELECT user_id, CAST(date_trunc('month', CAST(timezone('UTC', min(event_ts)) AS DATE)) AS DATE) AS cohort_month
    FROM email_sent_events
    WHERE event_status = 1 AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month
), active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', event_ts) AS DATE)) AS DATE) AS m
    FROM email_open_events
    WHERE event_status = 1 AND user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS month_offset,
       s.cohort_users, count(*) AS active_users
FROM active a JOIN cohorts c ON a.user_id = c.user_id JOIN sizes s ON s.cohort_month = c.cohort_month
WHERE a.m >= c.cohort_month
GROUP BY 1, 2, 3
