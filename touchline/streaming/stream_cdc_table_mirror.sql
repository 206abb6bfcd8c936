SELECT * FROM player_offers ANTI JOIN offer_table_changes USING (player_id)
UNION ALL
SELECT player_id, bet_id, event_id, event_type, stake, reward, updated_at
FROM offer_table_changes
QUALIFY seq = max(seq) OVER (PARTITION BY player_id) AND op <> 'd'
