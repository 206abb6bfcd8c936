WITH met AS (
    SELECT e.event_type, count(*) AS events, count(*) FILTER (r.is_set IS NOT TRUE) AS events_without_rule
    FROM kept_events e
    LEFT JOIN rule_versions r
      ON r.event_type = e.event_type AND r.seq <= e.seq AND (r.next_seq IS NULL OR e.seq < r.next_seq)
    GROUP BY e.event_type
), types AS (
    SELECT event_type,
           CASE active WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'no_rule' END AS rule_state,
           coalesce(events, 0) AS events,
           coalesce(events_without_rule, 0) AS events_without_rule
    FROM met FULL JOIN rules_now USING (event_type)
)
SELECT *, nullif(first_value(event_type) OVER spellings, event_type) AS usual_spelling
FROM types
WINDOW spellings AS (
    PARTITION BY translate(trim(event_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ORDER BY events DESC, event_type
)
