WITH written AS (
    SELECT *, arg_min(logged_at, seq) OVER (PARTITION BY player_id) AS first_seen
    FROM messages
    WHERE error IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY player_id)
)
SELECT w.player_id, w.bet_id, w.event_id, w.event_type, w.stake, w.reward,
       if(t.player_id IS NULL, w.first_seen, t.updated_at) AS updated_at
FROM written w LEFT JOIN player_offers t ON t.player_id = w.player_id
UNION ALL
SELECT * FROM player_offers ANTI JOIN written USING (player_id)
