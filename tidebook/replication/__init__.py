"""Change data capture (CDC): maintain replicas of application tables from a snapshot and a decoded change log."""
