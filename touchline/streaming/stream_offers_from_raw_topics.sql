WITH b AS (
    SELECT seq, bet_id, player_id, event_id, stake, status FROM judged_records WHERE topic = 'bets' AND reason IS NULL
), e AS (
    SELECT seq, event_id, event_type, logged_at FROM judged_records WHERE topic = 'match_events' AND reason IS NULL
), r AS (
    SELECT seq, if(deleted, msg_key, event_type) AS event_type, min_stake, reward, active
    FROM judged_records
    WHERE topic = 'rules' AND reason IS NULL
), seen_bets AS (
    SELECT b.* EXCLUDE (seq), e.event_type, e.seq AS event_seq, b.seq AS bet_seq, e.logged_at AS event_time
    FROM e JOIN b ON b.event_id = e.event_id AND b.seq <= e.seq
    QUALIFY b.seq = max(b.seq) OVER (PARTITION BY e.seq, b.bet_id)
), granted AS (
    SELECT c.player_id, c.bet_id, c.event_id, c.event_type, c.stake, r.reward, c.event_seq, c.bet_seq, c.event_time
    FROM seen_bets c ASOF JOIN r ON r.event_type = c.event_type AND r.seq <= c.event_seq
    WHERE c.status = 'OPEN' AND r.active AND (c.stake >= r.min_stake OR isnan(r.min_stake))
)
SELECT * EXCLUDE (event_time) FROM granted
