WITH deadlines AS (
    SELECT event_id, arg_min(logged_at, seq) + INTERVAL 6 HOURS AS deadline
    FROM kept_events
    WHERE event_type = 'FULL_TIME'
    GROUP BY event_id
)
SELECT event_id, bet_id, player_id, stake, seq AS bet_seq, deadline
FROM kept_bets JOIN deadlines USING (event_id)
WHERE logged_at <= deadline
  AND deadline <= greatest((SELECT max(logged_at) FROM kept_bets), (SELECT max(logged_at) FROM kept_events))
QUALIFY seq = max(seq) OVER (PARTITION BY event_id, bet_id) AND status = 'OPEN'
