SELECT event_id,
       count(*) FILTER (is_open) AS open_bets,
       coalesce(list(struct_pack(bet_id, player_id, event_id, market, stake, status) ORDER BY seq) FILTER (is_open), [])
           AS bets
FROM bet_changes
WHERE next_seq IS NULL
GROUP BY event_id
