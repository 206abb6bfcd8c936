SELECT e.logged_at::DATE AS event_date, e.event_type, count(DISTINCT e.seq) AS events,
       count(*) FILTER (d.bet_seq IS NULL) AS empty_events, count(d.bet_seq) AS candidates,
       count(*) FILTER (outcome = 'no_rule') AS no_rule, count(*) FILTER (outcome = 'inactive') AS inactive,
       count(*) FILTER (outcome = 'below_min_stake') AS below_min_stake,
       count(*) FILTER (outcome = 'offered') AS offered,
       count(DISTINCT d.player_id) FILTER (outcome = 'offered') AS players
FROM kept_events e LEFT JOIN decisions d ON d.event_seq = e.seq
GROUP BY ROLLUP (event_date, e.event_type)
