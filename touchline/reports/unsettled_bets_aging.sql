SELECT CASE WHEN event_id IN (SELECT event_id FROM kept_events WHERE event_type = 'FULL_TIME') THEN 'finished'
            WHEN event_id IN (SELECT event_id FROM kept_events) THEN 'started'
            ELSE 'not_started' END AS match_state,
       CASE WHEN logged_at + INTERVAL 1 DAY > latest THEN 'under_1d'
            WHEN logged_at + INTERVAL 7 DAYS > latest THEN 'under_7d'
            WHEN logged_at + INTERVAL 30 DAYS > latest THEN 'under_30d'
            ELSE 'older' END AS age_band,
       count(*) AS bets, count(DISTINCT event_id) AS matches, count(DISTINCT player_id) AS players,
       coalesce(sum(stake) FILTER (isfinite(stake)), 0) AS open_stake
FROM (SELECT *, (SELECT max(logged_at) FROM kept_bets) AS latest FROM open_at_end)
GROUP BY 1, 2
