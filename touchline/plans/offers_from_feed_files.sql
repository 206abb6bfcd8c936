WITH b AS (
    SELECT * FROM fed_bets
), e AS (
    SELECT * FROM fed_events
), r AS (
    SELECT * FROM captured_rules
), seen_bets AS (
    SELECT b.* EXCLUDE (seq), e.event_type, e.seq AS event_seq, b.seq AS bet_seq, e.logged_at AS event_time
    FROM e JOIN b ON b.event_id = e.event_id AND b.seq <= e.seq
    QUALIFY b.seq = max(b.seq) OVER (PARTITION BY e.seq, b.bet_id)
), granted AS (
    SELECT c.player_id, c.bet_id, c.event_id, c.event_type, c.stake, r.reward, c.event_seq, c.bet_seq, c.event_time
    FROM seen_bets c ASOF JOIN r ON r.event_type = c.event_type AND r.seq <= c.event_seq
    WHERE c.status = 'OPEN' AND r.active AND (c.stake >= r.min_stake OR isnan(r.min_stake))
)
SELECT player_id, bet_id, event_id, event_type, stake, reward,
       arg_min(event_time, event_seq) OVER (PARTITION BY player_id) AS updated_at
FROM granted
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY event_seq DESC, bet_seq DESC) = 1
