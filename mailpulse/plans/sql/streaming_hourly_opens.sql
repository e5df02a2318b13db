-- Status-1 opens that arrived at most a day late, per campaign and UTC hour.
SELECT campaign_id,
       date_trunc('hour', timezone('UTC', event_ts)) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', timezone('UTC', event_ts)) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS opens
FROM email_open_events
WHERE event_status = 1 AND event_ts IS NOT NULL AND epoch_us(ingested_at) - epoch_us(event_ts) <= 86400000000
GROUP BY 1, 2, 3
