"""Customer and product features, each computed from the history before a cutoff."""
