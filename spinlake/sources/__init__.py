"""Input sources: the song catalog and the activity log, as JSON files or parsed tables."""
