"""Connectors that load landed API pages into one table per resource. The caller is responsible for fetching pages."""
