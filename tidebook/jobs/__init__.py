"""Batch jobs that write tables. Each is safe to interrupt and rerun; scheduling is left to the caller."""
