SELECT t.event_type, t.min_stake::INT AS min_stake, count(c.bet_seq) AS offers, count(DISTINCT c.player_id) AS players,
       count(DISTINCT c.event_seq) AS events_with_offers
FROM (SELECT DISTINCT event_type, unnest(range(0, 101, 5)) AS min_stake FROM kept_events) t
LEFT JOIN candidates c ON c.event_type = t.event_type AND c.stake >= t.min_stake
GROUP BY t.event_type, t.min_stake
