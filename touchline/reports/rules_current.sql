SELECT event_type, min_stake, reward, active, seq AS rule_seq FROM rules_now
