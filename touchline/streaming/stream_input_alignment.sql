SELECT e.seq AS event_seq, b.seq AS bet_seq, e.event_id, e.event_type, b.bet_id, b.player_id, b.stake,
       b.seq > e.seq AS waited
FROM kept_events e JOIN kept_bets b ON b.event_id = e.event_id
WHERE b.seq <= e.seq OR epoch_us(b.sent_at) // 1000 <= e.ts AND b.logged_at <= e.logged_at + INTERVAL 5 SECONDS
QUALIFY b.seq = max(b.seq) OVER (PARTITION BY e.seq, b.bet_id) AND b.status = 'OPEN'
