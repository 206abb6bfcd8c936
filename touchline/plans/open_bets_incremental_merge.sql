WITH loads AS (
    SELECT *, date_trunc('week', logged_at)::DATE AS week FROM kept_bets
), states AS (
    SELECT week_start,
           coalesce(arg_max(status, seq) FILTER (week < week_start) = 'OPEN', false) AS was_open,
           arg_max(status, seq) = 'OPEN' AS is_open,
           arg_max(week, seq) = week_start AS is_new,
           arg_max(stake, seq) AS stake
    FROM (SELECT DISTINCT week AS week_start FROM loads) JOIN loads ON week <= week_start
    GROUP BY week_start, event_id, bet_id
)
SELECT week_start,
       count(*) FILTER (is_open AND NOT was_open) AS inserted,
       count(*) FILTER (is_open AND was_open AND is_new) AS updated,
       count(*) FILTER (was_open AND NOT is_open) AS deleted,
       count(*) FILTER (is_open) AS open_bets,
       coalesce(sum(stake) FILTER (is_open AND isfinite(stake)), 0) AS open_stake
FROM states
GROUP BY week_start
