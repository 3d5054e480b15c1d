"""Risk tiers, retention actions and responses to recommendation requests."""
