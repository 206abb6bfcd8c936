WITH chain AS (
    SELECT c.seq, c.player_id, c.op, lag(c.seq) OVER player AS previous_seq,
           CASE WHEN previous_seq IS NOT NULL
                THEN lag(if(c.op = 'd', NULL, (c.bet_id, c.event_id, c.event_type, c.stake, c.reward))) OVER player
                WHEN t.player_id IS NOT NULL
                THEN (t.bet_id, t.event_id, t.event_type, t.stake, t.reward) END AS expected,
           (doc ->> '$.before.bet_id', doc ->> '$.before.event_id', doc ->> '$.before.event_type',
            TRY_CAST(doc ->> '$.before.stake' AS DOUBLE), doc ->> '$.before.reward') AS found
    FROM offer_table_changes c LEFT JOIN player_offers t ON t.player_id = c.player_id
    WINDOW player AS (PARTITION BY c.player_id ORDER BY c.seq)
)
SELECT seq, player_id, op,
       CASE WHEN op = 'c' AND expected IS NOT NULL THEN 'insert_on_existing'
            WHEN op IN ('u', 'd') AND expected IS NULL THEN 'missing_row'
            WHEN op IN ('u', 'd') AND found IS DISTINCT FROM expected THEN 'before_differs' END AS problem,
       previous_seq
FROM chain
WHERE problem IS NOT NULL
