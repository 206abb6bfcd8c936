SELECT m.seq, m.player_id,
       CASE WHEN (m.player_id || m.bet_id || m.event_id || m.event_type || m.stake || m.reward) IS NULL
            THEN 'incomplete'
            WHEN b.seq IS NULL THEN 'unknown_bet'
            WHEN b.status <> 'OPEN' THEN 'bet_closed'
            WHEN b.player_id <> m.player_id OR b.stake <> m.stake THEN 'bet_differs'
            WHEN r.is_set IS NOT TRUE THEN 'no_rule'
            WHEN NOT r.active THEN 'inactive'
            WHEN m.stake < r.min_stake AND NOT isnan(r.min_stake) THEN 'below_min_stake'
            WHEN m.reward <> r.reward THEN 'wrong_reward'
            ELSE 'ok' END AS verdict
FROM messages m
ASOF LEFT JOIN kept_bets b ON b.event_id = m.event_id AND b.bet_id = m.bet_id AND b.seq <= m.seq
ASOF LEFT JOIN rule_versions r ON r.event_type = m.event_type AND r.seq <= m.seq
