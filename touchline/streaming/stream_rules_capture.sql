SELECT * FROM captured_rules
