SELECT * EXCLUDE (offered_at),
       arg_min(offered_at, event_seq) OVER (PARTITION BY player_id) AS updated_at,
       count(*) OVER (PARTITION BY player_id) AS offers
FROM offers
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY event_seq DESC, bet_seq DESC) = 1
