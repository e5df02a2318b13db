-- Audience per stored state, labelled with underscores afterwards; contacts without one form a group that counts nothing.
WITH per_state AS (
    SELECT campaign_id, user_state, CAST(sum(if(user_state IS NULL, 0, weight)) AS BIGINT) AS state_share
    FROM {{_audience}} AS audience
    GROUP BY ALL
)
SELECT * REPLACE (replace(user_state, ' ', '_') AS user_state) FROM per_state
