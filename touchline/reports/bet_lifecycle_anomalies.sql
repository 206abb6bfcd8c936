WITH tested AS (
    SELECT seq, event_id, bet_id,
           NOT bool_or(is_open) OVER bet AS close_without_open,
           is_open AND lag(status) OVER bet <> 'OPEN' AS reopened,
           player_id <> lag(player_id) OVER bet AS player_changed,
           (player_id, market, stake, status) = lag((player_id, market, stake, status)) OVER bet AS resent,
           event_id <> arg_min(event_id, seq) OVER (PARTITION BY bet_id) AS other_match,
           NOT is_open AND regexp_full_match(status, ' *[oO][pP][eE][nN] *') AS misspelt_open,
           NOT isfinite(stake) OR stake <= 0 AS bad_stake
    FROM bet_changes
    WINDOW bet AS (PARTITION BY event_id, bet_id ORDER BY seq)
)
SELECT seq, anomaly, event_id, bet_id
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (seq, event_id, bet_id)) INTO NAME anomaly VALUE applies)
WHERE applies
