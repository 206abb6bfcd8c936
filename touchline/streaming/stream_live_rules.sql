SELECT e.seq AS event_seq, e.event_id, e.event_type,
       CASE WHEN r.seq IS NULL THEN 'no_rule' WHEN r.active THEN 'active' ELSE 'inactive' END AS rule_state,
       r.seq AS rule_seq, r.min_stake, r.reward
FROM kept_events e
LEFT JOIN (SELECT * FROM rule_versions WHERE is_set) r
  ON r.event_type = e.event_type AND r.seq <= e.seq AND e.seq < coalesce(r.next_seq, 9223372036854775807)
