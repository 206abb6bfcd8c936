WITH endings AS (
    SELECT event_id, min(seq) AS end_seq FROM kept_events WHERE event_type = 'FULL_TIME' GROUP BY event_id
)
SELECT m.seq, m.player_id, m.event_id, m.event_type, e.seq AS trigger_seq,
       epoch_us(m.logged_at) // 1000 - epoch_us(e.logged_at) // 1000 AS delay_ms,
       CASE WHEN e.seq IS NULL THEN 'no_trigger'
            WHEN end_seq <= e.seq THEN 'post_match'
            WHEN end_seq <= m.seq THEN 'too_late'
            ELSE 'in_time' END AS verdict
FROM messages m
LEFT JOIN kept_events e ON e.event_id = m.event_id AND e.event_type = m.event_type AND e.seq <= m.seq
LEFT JOIN endings ON endings.event_id = m.event_id
WHERE m.player_id IS NOT NULL AND m.event_id IS NOT NULL AND m.event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY e.seq DESC) = 1
