SELECT e.seq AS event_seq, c.bet_seq, e.event_id, e.event_type, c.bet_id, c.player_id, c.stake, c.market
FROM kept_events e LEFT JOIN candidates c ON c.event_seq = e.seq
