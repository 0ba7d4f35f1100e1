"""Data quality: declarative checks, business rules, freshness, volume anomalies and schema drift."""
