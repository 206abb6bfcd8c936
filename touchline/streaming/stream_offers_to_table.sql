WITH written AS (
    SELECT *, arg_min(offered_at, event_seq) OVER (PARTITION BY player_id) AS first_seen
    FROM offers
    WHERE NOT contains(concat(player_id, bet_id, event_id, event_type, reward), chr(0))
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY event_seq DESC, bet_seq DESC) = 1
)
SELECT w.player_id, w.bet_id, w.event_id, w.event_type, w.stake, w.reward,
       if(t.player_id IS NULL, w.first_seen, t.updated_at) AS updated_at
FROM written w LEFT JOIN player_offers t ON t.player_id = w.player_id
UNION ALL
SELECT * FROM player_offers ANTI JOIN written USING (player_id)
