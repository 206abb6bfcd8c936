SELECT event_seq, bet_seq, event_id, event_type, bet_id, player_id, stake, '' AS reward FROM candidates
