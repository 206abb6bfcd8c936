WITH seen AS (
    SELECT e.logged_at - p.logged_at AS age, c.bet_seq IS NOT NULL AS is_candidate
    FROM kept_events e
    JOIN placements p ON p.event_id = e.event_id AND p.seq <= e.seq
    LEFT JOIN candidates c ON c.event_seq = e.seq AND c.bet_id = p.bet_id
)
SELECT window_hours, (SELECT count(*) FROM candidates) AS candidates, count(*) FILTER (is_candidate) AS caught,
       (SELECT count(*) FROM candidates) - count(*) FILTER (is_candidate) AS missed,
       count(*) FILTER (NOT is_candidate) AS false_pairs
FROM (VALUES (1), (6), (24), (72), (168)) AS windows (window_hours)
LEFT JOIN seen ON age <= to_hours(window_hours)
GROUP BY window_hours
