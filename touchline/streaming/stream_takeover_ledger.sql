WITH records AS (
    SELECT DISTINCT seq FROM bets
    UNION ALL SELECT DISTINCT seq FROM match_events
    UNION ALL SELECT DISTINCT seq FROM rule_changes
), ends AS (
    SELECT k::INT AS delivery_no, lo + k * (hi - lo) // 6 AS through
    FROM (SELECT min(seq) AS lo, max(seq) AS hi FROM records), generate_series(1, 6) numbers(k)
), deliveries AS (
    SELECT (SELECT min(delivery_no) FROM ends WHERE seq <= through) AS delivery_no,
           min(seq) AS first_seq, max(seq) AS committed_seq, count(*) AS records
    FROM records
    GROUP BY 1
)
SELECT delivery_no, if(delivery_no <= 3, 1, 2) AS run_no, committed_seq, records,
       (SELECT count(*) FROM offers WHERE event_seq BETWEEN first_seq AND committed_seq) AS offers,
       (SELECT count(DISTINCT player_id) FROM offers WHERE event_seq BETWEEN first_seq AND committed_seq) AS players,
       (SELECT count(*) FROM bet_changes
        WHERE is_open AND seq <= committed_seq AND coalesce(next_seq > committed_seq, true)) AS open_bets
FROM deliveries
