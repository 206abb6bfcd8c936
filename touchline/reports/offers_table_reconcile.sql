WITH m AS (
    SELECT * FROM messages WHERE error IS NULL QUALIFY seq = max(seq) OVER (PARTITION BY player_id)
), compared AS (
    SELECT player_id, m.seq AS last_seq, t.player_id IS NOT NULL AS is_stored,
           [name FOR name IN [if(m.bet_id IS DISTINCT FROM t.bet_id, 'bet_id', NULL),
                              if(m.event_id IS DISTINCT FROM t.event_id, 'event_id', NULL),
                              if(m.event_type IS DISTINCT FROM t.event_type, 'event_type', NULL),
                              if(m.stake IS DISTINCT FROM t.stake, 'stake', NULL),
                              if(m.reward IS DISTINCT FROM t.reward, 'reward', NULL)] IF name IS NOT NULL] AS changed
    FROM m FULL JOIN player_offers t USING (player_id)
)
SELECT player_id,
       CASE WHEN NOT is_stored THEN 'missing_in_table' WHEN last_seq IS NULL THEN 'table_only'
            WHEN len(changed) = 0 THEN 'equal' ELSE 'differs' END AS verdict,
       if(verdict = 'differs', changed, []) AS changed_fields, last_seq
FROM compared
