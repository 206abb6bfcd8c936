WITH ranked AS (
    SELECT event_type, stake, count(*) OVER (PARTITION BY event_type) AS total,
           count(*) OVER (PARTITION BY event_type ORDER BY stake DESC) AS at_least
    FROM candidates
    WHERE isfinite(stake)
)
SELECT event_type, total AS candidates, total // 4 AS budget, min(stake) FILTER (at_least <= total // 4) AS min_stake,
       count(*) FILTER (at_least <= total // 4) AS offers
FROM ranked
GROUP BY event_type, total
