SELECT seq AS from_seq, event_id, bet_id, row_number() OVER bet AS version_no, player_id, market, stake, status,
       is_open, next_seq AS to_seq, logged_at AS from_time, lead(logged_at) OVER bet AS to_time
FROM bet_changes
WINDOW bet AS (PARTITION BY event_id, bet_id ORDER BY seq)
