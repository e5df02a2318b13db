-- The three largest state shares per open-positive campaign.
SELECT campaign_id, rank, user_state, state_share FROM (
    SELECT campaign_id, user_state, state_share,
           CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY state_share DESC, user_state NULLS LAST) AS INTEGER) AS rank
    FROM {{state_share}} AS s
) AS r
WHERE rank <= 3
