WITH judged AS (
    SELECT * REPLACE (coalesce(error, 'violates constraint ' || CASE
               WHEN reward IS NULL THEN 'reward_is_set'
               WHEN length(reward) > 64 THEN 'reward_fits'
               WHEN isnan(stake) THEN 'stake_is_a_number' END) AS error)
    FROM messages
), written AS (
    SELECT *, arg_min(logged_at, seq) OVER (PARTITION BY player_id) AS first_seen
    FROM judged
    WHERE error IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY player_id)
)
SELECT 'dead_letter' AS place, seq, player_id, bet_id, event_id, event_type, stake, reward,
       NULL::TIMESTAMP AS updated_at, error
FROM judged WHERE error IS NOT NULL
UNION ALL
SELECT 'table', NULL, w.player_id, w.bet_id, w.event_id, w.event_type, w.stake, w.reward,
       if(t.player_id IS NULL, w.first_seen, t.updated_at), NULL
FROM written w LEFT JOIN player_offers t ON t.player_id = w.player_id
UNION ALL
SELECT 'table', NULL, *, NULL FROM player_offers ANTI JOIN written USING (player_id)
