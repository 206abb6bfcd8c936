SELECT event_id, market, count(*) AS open_bets, count(DISTINCT player_id) AS players,
       coalesce(sum(stake) FILTER (isfinite(stake)), 0) AS open_stake, max(stake) FILTER (isfinite(stake)) AS max_stake
FROM open_at_end
GROUP BY event_id, market
