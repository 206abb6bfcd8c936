WITH RECURSIVE echoes AS (
    SELECT event_id, player_id AS one, lag(player_id) OVER alike AS other
    FROM placements
    WHERE isfinite(stake)
    WINDOW alike AS (PARTITION BY event_id, market, stake ORDER BY sent_at, seq)
    QUALIFY one <> other AND sent_at <= lag(sent_at) OVER alike + INTERVAL 10 SECONDS
), links AS (
    SELECT one, other
    FROM (SELECT * FROM echoes UNION SELECT event_id, other, one FROM echoes)
    GROUP BY one, other
    HAVING count(*) >= 2
), chains AS (
    SELECT one, other FROM links
    UNION
    SELECT chains.one, links.other FROM chains JOIN links ON links.one = chains.other
)
SELECT one AS player_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.one = chains.one) AS links
FROM chains
GROUP BY one
