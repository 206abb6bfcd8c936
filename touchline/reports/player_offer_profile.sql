WITH favourites AS (
    SELECT player_id, list(reward ORDER BY reward) AS rewards, first(reward ORDER BY times DESC, reward) AS top_reward
    FROM (SELECT player_id, reward, count(*) AS times FROM offers GROUP BY player_id, reward)
    GROUP BY player_id
), tallies AS (
    SELECT player_id, bets, count(*) FILTER (outcome = 'offered') AS offered,
           count(*) FILTER (outcome = 'no_rule') AS no_rule, count(*) FILTER (outcome = 'inactive') AS inactive,
           count(*) FILTER (outcome = 'below_min_stake') AS below_min_stake
    FROM (SELECT player_id, count(DISTINCT (event_id, bet_id)) AS bets FROM kept_bets GROUP BY player_id)
    LEFT JOIN decisions USING (player_id)
    GROUP BY player_id, bets
)
SELECT tallies.*, coalesce(rewards, []) AS rewards, top_reward FROM tallies LEFT JOIN favourites USING (player_id)
