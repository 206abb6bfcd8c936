SELECT * EXCLUDE (offered_at) FROM offers
