SELECT d.player_id, f.reward, count(*) AS missed_offers, count(DISTINCT d.event_id) AS matches,
       min(d.event_seq) AS first_seq, max(d.event_seq) AS last_seq
FROM decisions d
ASOF JOIN (SELECT * FROM rule_versions WHERE is_set AND active) f
  ON f.event_type = d.event_type AND f.seq <= d.event_seq
WHERE d.outcome IN ('no_rule', 'inactive') AND (d.stake >= f.min_stake OR isnan(f.min_stake))
GROUP BY d.player_id, f.reward
