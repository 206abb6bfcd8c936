SELECT * FROM kept_events
WINDOW copies AS (PARTITION BY event_id, minute, event_type, home_score, away_score, ts ORDER BY seq)
QUALIFY coalesce(logged_at > lag(logged_at) OVER copies + INTERVAL 10 MINUTES, true)
