SELECT r.seq AS rule_seq, r.event_type, r.op, r.min_stake, r.reward, r.active, r.next_seq,
       count(DISTINCT e.seq) AS events, count(d.bet_seq) AS candidates,
       count(*) FILTER (d.outcome = 'offered') AS offers,
       count(DISTINCT d.player_id) FILTER (d.outcome = 'offered') AS players
FROM rule_versions r
LEFT JOIN kept_events e
  ON e.event_type = r.event_type AND r.seq <= e.seq AND e.seq < coalesce(r.next_seq, 9223372036854775807)
LEFT JOIN decisions d ON d.event_seq = e.seq
GROUP BY 1, 2, 3, 4, 5, 6, 7
