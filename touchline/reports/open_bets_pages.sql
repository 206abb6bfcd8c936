SELECT event_id, page_no, list(struct_pack(bet_id, player_id, event_id, market, stake, status) ORDER BY seq) AS bets
FROM (SELECT *, (row_number() OVER (PARTITION BY event_id ORDER BY seq) + 99) // 100 AS page_no FROM open_at_end)
GROUP BY event_id, page_no
