SELECT seq, event_id, bet_id, player_id, market, stake,
       if(is_open, if(was_open, 'replaced', 'added'), if(was_open, 'removed', 'ignored')) AS effect,
       open_after AS open_bets
FROM counted_changes
