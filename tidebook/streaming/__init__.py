"""Structured Streaming jobs. All retain late data and are unaffected by duplicates, batch boundaries or restarts."""
