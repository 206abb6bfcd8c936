SELECT seq, event_id AS msg_key, * EXCLUDE (seq, logged_at) FROM fed_events
