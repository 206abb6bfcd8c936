SELECT seq, topic, file_name, line_no, line_text,
       CASE WHEN len(cells) < 6 THEN 'short_row' ELSE 'bad_number' END AS reason,
       CASE WHEN len(cells) < 6 THEN NULL
            WHEN topic = 'bets' THEN 'stake'
            WHEN TRY_CAST(wholes[2] AS INT) IS NULL THEN 'minute'
            WHEN TRY_CAST(wholes[4] AS INT) IS NULL THEN 'home_score'
            WHEN TRY_CAST(wholes[5] AS INT) IS NULL THEN 'away_score'
            ELSE 'ts' END AS bad_field
FROM feed_numbers
WHERE topic IN ('bets', 'match_events') AND seq NOT IN (SELECT seq FROM fed_bets UNION SELECT seq FROM fed_events)
