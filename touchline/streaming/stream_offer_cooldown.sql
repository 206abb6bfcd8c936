WITH RECURSIVE sent AS (
    SELECT player_id, min(seq) AS seq, arg_min(logged_at, seq) AS logged_at FROM delivered GROUP BY player_id
    UNION ALL
    SELECT m.player_id, min(m.seq), arg_min(m.logged_at, m.seq)
    FROM sent s
    JOIN delivered m ON m.player_id = s.player_id AND m.seq > s.seq AND m.logged_at >= s.logged_at + INTERVAL 15 MINUTES
    GROUP BY m.player_id
)
SELECT m.seq, m.player_id, m.reward, s.seq = m.seq AS sent, nullif(s.seq, m.seq) AS blocked_by
FROM delivered m ASOF JOIN sent s ON s.player_id = m.player_id AND s.seq <= m.seq
