"""Read-only analyses of bets, rules, offers and the health of their feeds."""
