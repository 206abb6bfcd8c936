WITH hours AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS changes,
           count(*) FILTER (is_open AND NOT was_open) AS opened,
           count(*) FILTER (was_open AND NOT is_open) AS closed,
           count(*) FILTER (is_open AND NOT was_open AND open_after = 1) AS starts,
           count(*) FILTER (was_open AND NOT is_open AND open_after = 0) AS ends
    FROM counted_changes
    GROUP BY hour_start
)
SELECT hour_start, changes, opened, closed,
       sum(opened - closed) OVER (ORDER BY hour_start)::BIGINT AS open_bets,
       sum(starts - ends) OVER (ORDER BY hour_start)::BIGINT AS open_matches
FROM hours
