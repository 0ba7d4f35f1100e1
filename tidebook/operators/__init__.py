"""Domain-agnostic DataFrame operators: deduplication, joins, merges, version history and graphs."""
