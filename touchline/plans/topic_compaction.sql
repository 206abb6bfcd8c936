SELECT DISTINCT * FROM topic_records
QUALIFY topic NOT IN ('bets', 'rules')
     OR msg_key IS NOT NULL AND msg_value IS NOT NULL AND seq = max(seq) OVER (PARTITION BY topic, msg_key)
