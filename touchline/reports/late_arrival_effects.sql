WITH views AS (
    SELECT e.seq AS event_seq, b.bet_id, e.event_id, e.event_type,
           last(b ORDER BY b.seq) FILTER (b.seq <= e.seq) AS arrived,
           last(b ORDER BY b.sent_at, b.seq) FILTER (epoch_us(b.sent_at) // 1000 <= e.ts) AS sent
    FROM kept_events e JOIN kept_bets b ON b.event_id = e.event_id
    GROUP BY 1, 2, 3, 4
)
SELECT event_seq, bet_id, event_id, event_type,
       if(sent.status = 'OPEN', sent.seq, arrived.seq) AS bet_seq,
       if(sent.status = 'OPEN', sent.player_id, arrived.player_id) AS player_id,
       if(sent.status = 'OPEN', 'missed', 'spurious') AS effect
FROM views
WHERE coalesce(sent.status = 'OPEN', false) <> coalesce(arrived.status = 'OPEN', false)
