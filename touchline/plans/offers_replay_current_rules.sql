SELECT * FROM offers_under_rules_now
