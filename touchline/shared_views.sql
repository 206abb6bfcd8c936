WITH kept_bets AS (
    SELECT DISTINCT * FROM bets WHERE COLUMNS(*) IS NOT NULL
), kept_events AS (
    SELECT DISTINCT * FROM match_events WHERE COLUMNS(*) IS NOT NULL
), bet_changes AS (
    SELECT *,
           lead(seq) OVER bet AS next_seq,
           status = 'OPEN' AS is_open,
           coalesce(lag(status) OVER bet = 'OPEN', false) AS was_open
    FROM kept_bets
    WINDOW bet AS (PARTITION BY event_id, bet_id ORDER BY seq)
), counted_changes AS (
    SELECT *, sum(is_open::INT - was_open::INT) OVER (PARTITION BY event_id ORDER BY seq)::BIGINT AS open_after
    FROM bet_changes
), open_at_end AS (
    SELECT * FROM bet_changes WHERE is_open AND next_seq IS NULL
), placements AS (
    SELECT * FROM kept_bets
    WHERE status = 'OPEN'
    QUALIFY seq = min(seq) OVER (PARTITION BY event_id, bet_id)
), rule_versions AS (
    SELECT *,
           lead(seq) OVER (PARTITION BY event_type ORDER BY seq) AS next_seq,
           op <> 'd' AND min_stake IS NOT NULL AND reward IS NOT NULL AND active IS NOT NULL AS is_set
    FROM (SELECT DISTINCT * FROM rule_changes)
), rules_now AS (
    SELECT * FROM rule_versions WHERE is_set AND next_seq IS NULL
), candidates AS (
    SELECT e.seq AS event_seq, b.seq AS bet_seq, e.event_id, e.event_type, b.bet_id, b.player_id, b.stake,
           b.market, e.logged_at AS event_time
    FROM kept_events e
    JOIN bet_changes b
      ON b.event_id = e.event_id AND b.is_open AND b.seq <= e.seq AND (b.next_seq IS NULL OR e.seq < b.next_seq)
), decisions AS (
    SELECT c.*, r.seq AS rule_seq, r.min_stake,
           CASE WHEN r.seq IS NULL THEN 'no_rule'
                WHEN NOT r.active THEN 'inactive'
                WHEN c.stake < r.min_stake AND NOT isnan(r.min_stake) THEN 'below_min_stake'
                ELSE 'offered' END AS outcome,
           CASE WHEN outcome = 'offered' THEN r.reward END AS reward
    FROM candidates c
    LEFT JOIN (SELECT * FROM rule_versions WHERE is_set) r
      ON r.event_type = c.event_type AND r.seq <= c.event_seq
     AND c.event_seq < coalesce(r.next_seq, 9223372036854775807)
), offers AS (
    SELECT player_id, bet_id, event_id, event_type, stake, reward, event_seq, bet_seq, event_time AS offered_at
    FROM decisions
    WHERE outcome = 'offered'
), offers_under_rules_now AS (
    SELECT c.player_id, c.bet_id, c.event_id, c.event_type, c.stake, r.reward, c.event_seq, c.bet_seq
    FROM candidates c
    JOIN rules_now r USING (event_type)
    WHERE r.active AND (c.stake >= r.min_stake OR isnan(r.min_stake))
), messages AS (
    SELECT DISTINCT *,
           CASE WHEN player_id IS NULL THEN 'null_key'
                WHEN coalesce(bet_id, event_id, event_type, reward) IS NULL AND stake IS NULL THEN 'null_value'
                WHEN len(extra_fields) > 0 THEN 'unknown_field'
                WHEN contains(concat(player_id, bet_id, event_id, event_type, reward), chr(0)) THEN 'bad_text'
           END AS error
    FROM offer_messages
), delivered AS (
    SELECT * FROM messages WHERE player_id IS NOT NULL AND reward IS NOT NULL
), feed_rows AS (
    SELECT *, string_split(regexp_replace(line_text, ',+$', ''), ',') AS cells
    FROM feed_lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '[ \t]*')
), feed_numbers AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS BIGINT) END
            FOR cell IN cells] AS wholes,
           [CASE WHEN regexp_full_match(cell,
                          ' *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *')
                 THEN trim(cell, ' ') END
            FOR cell IN cells] AS reals
    FROM feed_rows
), fed_bets AS (
    SELECT seq, cells[1] AS bet_id, cells[2] AS player_id, cells[3] AS event_id, cells[4] AS market,
           reals[5]::DOUBLE AS stake, cells[6] AS status
    FROM feed_numbers
    WHERE topic = 'bets' AND len(cells) >= 6 AND reals[5] IS NOT NULL
), fed_events AS (
    SELECT * FROM (
        SELECT seq, cells[1] AS event_id, TRY_CAST(wholes[2] AS INT) AS minute, cells[3] AS event_type,
               TRY_CAST(wholes[4] AS INT) AS home_score, TRY_CAST(wholes[5] AS INT) AS away_score,
               wholes[6] AS ts, logged_at
        FROM feed_numbers
        WHERE topic = 'match_events'
    )
    WHERE COLUMNS(*) IS NOT NULL
), json_records AS (
    SELECT DISTINCT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS doc FROM topic_records
), json_fields AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.bet_id') = 'VARCHAR' THEN doc ->> '$.bet_id' END AS bet_id,
           CASE WHEN json_type(doc, '$.player_id') = 'VARCHAR' THEN doc ->> '$.player_id' END AS player_id,
           CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN doc ->> '$.event_id' END AS event_id,
           CASE WHEN json_type(doc, '$.market') = 'VARCHAR' THEN doc ->> '$.market' END AS market,
           CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
           CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> '$.event_type' END AS event_type,
           CASE WHEN json_type(doc, '$.reward') = 'VARCHAR' THEN doc ->> '$.reward' END AS reward,
           TRY_CAST((doc -> '$.stake')::VARCHAR AS DOUBLE) AS stake,
           TRY_CAST((doc -> '$.min_stake')::VARCHAR AS DOUBLE) AS min_stake,
           CASE WHEN json_type(doc, '$.minute') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.minute' AS INT) END AS minute,
           CASE WHEN json_type(doc, '$.home_score') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.home_score' AS INT) END AS home_score,
           CASE WHEN json_type(doc, '$.away_score') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.away_score' AS INT) END AS away_score,
           CASE WHEN json_type(doc, '$.ts') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.ts' AS BIGINT) END AS ts,
           CASE WHEN json_type(doc, '$.active') = 'BOOLEAN' THEN (doc ->> '$.active') = 'true' END AS active
    FROM json_records
), judged_records AS (
    SELECT *,
           topic = 'rules' AND msg_value IS NULL AND msg_key IS NOT NULL AS deleted,
           CASE WHEN topic NOT IN ('bets', 'match_events', 'rules') THEN 'unknown_topic'
                WHEN deleted THEN NULL
                WHEN msg_value IS NULL THEN 'null_value'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN topic = 'bets' AND (bet_id || player_id || event_id || market || stake || status) IS NULL
                  OR topic = 'match_events'
                     AND (event_id || minute || event_type || home_score || away_score || ts) IS NULL
                  OR topic = 'rules' AND (event_type || min_stake || reward || active) IS NULL
                THEN 'bad_field' END AS reason
    FROM json_fields
), envelopes AS (
    SELECT DISTINCT seq, CASE WHEN json_valid(envelope) THEN envelope END AS doc FROM db_changes
), public_changes AS (
    SELECT seq, doc, doc ->> '$.source.table' AS table_name, doc ->> '$.op' AS op,
           CASE WHEN (doc ->> '$.op') = 'd' THEN doc -> '$.before' ELSE doc -> '$.after' END AS image
    FROM envelopes
    WHERE (doc ->> '$.source.schema') = 'public' AND (doc ->> '$.op') IN ('c', 'u', 'r', 'd')
), captured_rules AS (
    SELECT -1::BIGINT AS seq, 'r' AS op, event_type, min_stake::DOUBLE AS min_stake, reward, active
    FROM offer_rules
    UNION ALL
    SELECT seq, op, image ->> '$.event_type', NULL, NULL, NULL
    FROM public_changes
    WHERE table_name = 'offer_rules' AND op = 'd' AND json_type(image, '$.event_type') = 'VARCHAR'
    UNION ALL
    SELECT seq, op, image ->> '$.event_type', TRY_CAST(image ->> '$.min_stake' AS DOUBLE), image ->> '$.reward',
           (image ->> '$.active') = 'true'
    FROM public_changes
    WHERE table_name = 'offer_rules' AND op <> 'd'
      AND json_type(image, '$.event_type') = 'VARCHAR' AND json_type(image, '$.reward') = 'VARCHAR'
      AND json_type(image, '$.min_stake') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(image, '$.active') = 'BOOLEAN'
), offer_table_changes AS (
    SELECT seq, op, doc, image ->> '$.player_id' AS player_id, image ->> '$.bet_id' AS bet_id,
           image ->> '$.event_id' AS event_id, image ->> '$.event_type' AS event_type,
           TRY_CAST(image ->> '$.stake' AS DOUBLE) AS stake, image ->> '$.reward' AS reward,
           make_timestamp(TRY_CAST(image ->> '$.updated_at' AS BIGINT)) AS updated_at
    FROM public_changes
    WHERE table_name = 'player_offers' AND json_type(image, '$.player_id') = 'VARCHAR'
)
