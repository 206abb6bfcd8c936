WITH followed AS (
    SELECT reward, lead(reward) OVER player AS next_reward,
           (epoch_us(lead(logged_at) OVER player) - epoch_us(logged_at)) / 1e6 AS seconds
    FROM delivered
    WINDOW player AS (PARTITION BY player_id ORDER BY seq)
)
SELECT reward, count(*) AS offers, count(seconds) AS overwritten, count(*) FILTER (seconds < 60) AS within_minute,
       count(*) FILTER (next_reward <> reward) AS by_other_reward, median(if(seconds < 0, 0, seconds)) AS median_seconds
FROM followed
GROUP BY reward
