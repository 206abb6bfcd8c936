SELECT event_seq, bet_seq, d.event_type, d.bet_id, d.player_id, d.reward AS reward_then, n.reward AS reward_now,
       CASE WHEN d.reward IS NULL THEN 'added' WHEN n.reward IS NULL THEN 'removed' ELSE 'changed' END AS drift
FROM decisions d LEFT JOIN offers_under_rules_now n USING (event_seq, bet_seq)
WHERE d.reward IS DISTINCT FROM n.reward
