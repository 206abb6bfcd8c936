WITH declared (topic, field_no, kind) AS (
    VALUES ('bets', 5, 'double'), ('match_events', 2, 'int'), ('match_events', 4, 'int'), ('match_events', 5, 'int'),
           ('match_events', 6, 'long'), ('rule_drafts', 2, 'float'), ('rule_drafts', 4, 'boolean')
), typed AS (
    SELECT seq, field_no, topic,
           CASE kind WHEN 'long' THEN wholes[field_no]
                     WHEN 'int' THEN TRY_CAST(wholes[field_no] AS INT) END AS long_value,
           CASE kind WHEN 'double' THEN reals[field_no]::DOUBLE
                     WHEN 'float' THEN reals[field_no]::FLOAT END AS double_value,
           CASE kind WHEN 'boolean' THEN lower(cells[field_no]) = 'true' END AS bool_value
    FROM feed_numbers JOIN declared USING (topic)
    WHERE field_no <= len(cells)
)
SELECT seq, field_no, topic, long_value IS NOT NULL OR double_value IS NOT NULL OR bool_value IS NOT NULL AS ok,
       long_value, double_value, bool_value
FROM typed
