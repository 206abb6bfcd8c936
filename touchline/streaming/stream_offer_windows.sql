SELECT window_start, reward, count(*) AS offers, count(DISTINCT player_id) AS players,
       coalesce(sum(stake) FILTER (isfinite(stake)), 0) AS total_stake
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, logged_at) - to_minutes(unnest([0, 5])) AS window_start FROM delivered)
GROUP BY window_start, reward
