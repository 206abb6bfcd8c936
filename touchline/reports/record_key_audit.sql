SELECT seq, topic, partition_no, log_offset, msg_key,
       CASE topic WHEN 'bets' THEN bet_id WHEN 'match_events' THEN event_id ELSE event_type END AS expected_key
FROM judged_records
WHERE reason IS NULL AND NOT deleted AND msg_key IS DISTINCT FROM expected_key
