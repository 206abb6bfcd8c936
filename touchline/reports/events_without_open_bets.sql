SELECT seq AS event_seq, event_id, event_type,
       CASE WHEN first_seq <= seq THEN 'all_closed' WHEN first_seq > seq THEN 'no_bets_yet' ELSE 'no_bets' END AS reason
FROM kept_events
LEFT JOIN (SELECT event_id, min(seq) AS first_seq FROM kept_bets GROUP BY event_id) USING (event_id)
WHERE seq NOT IN (SELECT event_seq FROM candidates)
