SELECT * EXCLUDE (offered_at) FROM offers
WHERE 2 * event_seq::HUGEINT > (SELECT min(seq)::HUGEINT + max(seq) FROM match_events)
