WITH sent AS (
    SELECT * FROM delivered WHERE event_type IS NOT NULL
), credits AS (
    SELECT m.seq, p.seq AS bet_seq, p.stake
    FROM placements p ASOF JOIN sent m ON m.player_id = p.player_id AND m.seq < p.seq
    WHERE p.logged_at BETWEEN m.logged_at AND m.logged_at + INTERVAL 30 MINUTES
)
SELECT event_type, reward, count(DISTINCT sent.seq) AS offers, count(DISTINCT c.seq) AS followed_offers,
       count(c.bet_seq) AS bets, coalesce(sum(c.stake) FILTER (isfinite(c.stake)), 0) AS total_stake
FROM sent LEFT JOIN credits c ON c.seq = sent.seq
GROUP BY event_type, reward
