SELECT e.seq AS event_seq, e.event_id, e.event_type, count(c.bet_seq) AS open_bets,
       count(DISTINCT c.player_id) AS players, coalesce(sum(c.stake) FILTER (isfinite(c.stake)), 0) AS open_stake
FROM kept_events e LEFT JOIN candidates c ON c.event_seq = e.seq
GROUP BY e.seq, e.event_id, e.event_type
