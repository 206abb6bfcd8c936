WITH mended AS (
    SELECT seq, error, stake, replace(COLUMNS('^(player_id|bet_id|event_id|event_type|reward)$'), chr(0), '') AS '\1',
           coalesce(error IN ('null_key', 'null_value'), false) AS is_lost
    FROM messages
)
SELECT seq,
       CASE WHEN is_lost THEN 'unrepairable'
            WHEN EXISTS (FROM mended n WHERE n.player_id = m.player_id AND NOT n.is_lost AND n.seq > m.seq)
            THEN 'superseded'
            WHEN player_id IN (SELECT player_id FROM player_offers
                               UNION SELECT player_id FROM messages WHERE error IS NULL)
            THEN 'updated'
            ELSE 'inserted' END AS outcome,
       player_id, bet_id, event_id, event_type, stake, reward
FROM mended m
WHERE error IS NOT NULL
