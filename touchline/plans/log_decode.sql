SELECT seq, topic, msg_key, deleted, bet_id, player_id, event_id, market, stake, status
FROM judged_records WHERE reason IS NULL AND topic = 'bets'
UNION ALL BY NAME
SELECT seq, topic, msg_key, deleted, event_id, minute, event_type, home_score, away_score, ts
FROM judged_records WHERE reason IS NULL AND topic = 'match_events'
UNION ALL BY NAME
SELECT seq, topic, msg_key, deleted, if(deleted, msg_key, event_type) AS event_type, min_stake, reward, active
FROM judged_records WHERE reason IS NULL AND topic = 'rules'
