"""Metric definitions for the marts, and the ad hoc queries and dashboards built on them."""
