WITH carried AS (
    SELECT seq, unnest(['player_id', 'bet_id', 'event_id', 'event_type', 'stake', 'reward']) AS field_name,
           unnest([player_id, bet_id, event_id, event_type, stake::VARCHAR, reward]) AS content
    FROM messages
    UNION ALL
    SELECT seq, unnest(extra_fields, recursive := true) FROM messages
), target AS (
    SELECT column_name AS field_name, true AS is_column FROM (DESCRIBE player_offers)
)
SELECT field_name,
       CASE WHEN count(seq) = 0 THEN 'target_only' WHEN is_column THEN 'matched'
            ELSE 'missing_in_target' END AS verdict,
       count(DISTINCT seq) AS messages, count(DISTINCT seq) FILTER (content IS NOT NULL) AS filled,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM carried FULL JOIN target USING (field_name)
WHERE field_name IS NOT NULL
GROUP BY field_name, is_column
