WITH originals AS (
    SELECT * FROM kept_events
    QUALIFY seq = min(seq) OVER (PARTITION BY event_id, minute, event_type, home_score, away_score, ts)
), steps AS (
    SELECT seq, event_type, minute < lag(minute) OVER game AS minute_back, ts < lag(ts) OVER game AS ts_back,
           [home_score::BIGINT - lag(home_score, 1, 0) OVER game, away_score::BIGINT - lag(away_score, 1, 0) OVER game]
               AS scored
    FROM originals
    WINDOW game AS (PARTITION BY event_id ORDER BY seq)
)
SELECT r.event_id, count(*) AS events, count(*) - count(k.seq) AS incomplete, count(k.seq) - count(s.seq) AS resends,
       count(*) FILTER (minute_back) AS minute_regressions, count(*) FILTER (ts_back) AS ts_regressions,
       count(*) FILTER (if(s.event_type = 'GOAL', scored NOT IN ([0, 1], [1, 0]), scored <> [0, 0])) AS score_errors
FROM (SELECT DISTINCT seq, event_id FROM match_events WHERE event_id IS NOT NULL) r
LEFT JOIN kept_events k ON k.seq = r.seq
LEFT JOIN steps s ON s.seq = r.seq
GROUP BY r.event_id
