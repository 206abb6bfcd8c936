SELECT event_id, bet_id, player_id, market, stake, seq AS bet_seq FROM open_at_end
