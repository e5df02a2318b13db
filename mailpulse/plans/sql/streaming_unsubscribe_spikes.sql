-- Campaign hours with at least five on-time status-1 unsubscribes.
SELECT campaign_id, date_trunc('hour', timezone('UTC', event_ts)) AT TIME ZONE 'UTC' AS window_start, count(*) AS unsubscribes
FROM email_unsubscribe_events
WHERE event_status = 1 AND event_ts IS NOT NULL AND campaign_id IS NOT NULL
  AND epoch_us(ingested_at) - epoch_us(event_ts) <= 86400000000
GROUP BY 1, 2
HAVING count(*) >= 5
