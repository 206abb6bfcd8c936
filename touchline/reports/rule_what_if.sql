WITH edited AS (
    SELECT 'base' AS scenario, * FROM rules_now
    UNION ALL SELECT 'goal_off', * FROM rules_now WHERE event_type <> 'GOAL'
    UNION ALL SELECT 'goal_min_55', * REPLACE (if(event_type = 'GOAL', 55, min_stake) AS min_stake) FROM rules_now
    UNION ALL SELECT 'red_card_deleted', * FROM rules_now WHERE event_type <> 'RED_CARD'
), granted AS (
    SELECT scenario, player_id, stake
    FROM candidates JOIN edited USING (event_type)
    WHERE active AND (stake >= min_stake OR isnan(min_stake))
), base_players AS (
    SELECT DISTINCT player_id FROM granted WHERE scenario = 'base'
)
SELECT scenario, count(player_id) AS offers, count(DISTINCT player_id) AS players,
       coalesce(sum(stake) FILTER (isfinite(stake)), 0) AS offered_stake,
       (SELECT count(*) FROM base_players) - count(DISTINCT player_id) FILTER (player_id IN (FROM base_players))
           AS players_lost
FROM (VALUES ('base'), ('goal_off'), ('goal_min_55'), ('red_card_deleted')) AS names (scenario)
LEFT JOIN granted USING (scenario)
GROUP BY scenario
