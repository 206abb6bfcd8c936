SELECT seq, error, player_id, bet_id, event_id, event_type, stake, reward, extra_fields, logged_at
FROM messages
WHERE error IS NOT NULL
