-- Planned sends against real ones: an attempt belongs to the latest plan at or before it.
WITH plans AS (
    SELECT DISTINCT campaign_id, user_id, planned_at FROM planned_sends
    WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL AND planned_at IS NOT NULL
), attempts AS (
    SELECT campaign_id, user_id, event_ts, coalesce(bool_or(event_status = 1), false) AS success FROM email_sent_events
    WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY campaign_id, user_id, event_ts
), matched AS (
    SELECT a.*, p.planned_at FROM attempts a ASOF LEFT JOIN plans p
      ON a.campaign_id = p.campaign_id AND a.user_id = p.user_id AND a.event_ts >= p.planned_at
), outcomes AS (
    SELECT p.campaign_id, count(m.event_ts) AS tries, min(m.event_ts) FILTER (WHERE m.success) AS first_at, p.planned_at
    FROM plans p LEFT JOIN matched m USING (campaign_id, user_id, planned_at)
    GROUP BY p.campaign_id, p.user_id, p.planned_at
), by_plan AS (
    SELECT campaign_id, count(*) AS planned, count(first_at) AS delivered,
           count(*) FILTER (WHERE tries > 0 AND first_at IS NULL) AS failed, count(*) FILTER (WHERE tries = 0) AS unattempted,
           avg(epoch_us(first_at) - epoch_us(planned_at)) / 60000000 AS mean_delay_minutes
    FROM outcomes GROUP BY campaign_id
), by_attempt AS (
    SELECT campaign_id, count(*) FILTER (WHERE success) AS successes FROM attempts GROUP BY campaign_id
)
SELECT campaign_id, coalesce(planned, 0) AS planned, coalesce(delivered, 0) AS delivered, coalesce(failed, 0) AS failed,
       coalesce(unattempted, 0) AS unattempted, coalesce(successes, 0) - coalesce(delivered, 0) AS unplanned, mean_delay_minutes
FROM by_plan FULL JOIN by_attempt USING (campaign_id)
