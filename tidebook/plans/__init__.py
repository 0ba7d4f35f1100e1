"""Dependencies between models, and which models are materialized as marts."""
