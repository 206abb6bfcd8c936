WITH sides AS (
    SELECT player_id, bet_id, event_id, event_type, reward, event_seq, NULL::BIGINT AS seq FROM offers
    UNION ALL
    SELECT player_id, bet_id, event_id, event_type, reward, NULL, seq FROM delivered
    WHERE bet_id IS NOT NULL AND event_id IS NOT NULL AND event_type IS NOT NULL
)
SELECT player_id, bet_id, event_id, event_type, reward, count(event_seq) AS due, count(seq) AS delivered,
       CASE WHEN count(seq) = 0 THEN 'missing'
            WHEN count(event_seq) = 0 THEN 'unexpected'
            WHEN count(seq) < count(event_seq) THEN 'too_few'
            ELSE 'too_many' END AS verdict,
       max(event_seq) AS last_event_seq, max(seq) AS last_message_seq
FROM sides
GROUP BY player_id, bet_id, event_id, event_type, reward
HAVING count(seq) <> count(event_seq)
