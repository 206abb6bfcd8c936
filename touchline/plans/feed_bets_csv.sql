SELECT seq, bet_id AS msg_key, * EXCLUDE (seq) FROM fed_bets
