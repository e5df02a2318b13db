-- Open percent per stored contact state.
SELECT user_state, open_rows, opens,
       CASE WHEN open_rows = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * opens / open_rows END AS open_percent
FROM (
    SELECT u.user_state,
           count(*) FILTER (WHERE e.event_status IS NOT NULL) AS open_rows,
           count(*) FILTER (WHERE e.event_status = 1) AS opens
    FROM email_open_events e
    JOIN (SELECT DISTINCT user_id, user_state FROM user_details) u ON e.user_id = u.user_id
    GROUP BY u.user_state
) AS c
