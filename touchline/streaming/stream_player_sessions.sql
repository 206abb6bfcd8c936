WITH marked AS (
    SELECT *, coalesce(sent_at > lag(sent_at) OVER player + INTERVAL 30 MINUTES, true) AS starts
    FROM kept_bets
    WHERE status = 'OPEN'
    WINDOW player AS (PARTITION BY player_id ORDER BY sent_at, seq)
)
SELECT player_id, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS changes,
       count(DISTINCT event_id) AS matches
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY player_id ORDER BY sent_at, seq) AS session_no FROM marked)
GROUP BY player_id, session_no
