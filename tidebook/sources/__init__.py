"""Data sources and sinks: raw tables, JSON exports, landed API pages, lookups and stored tables."""
