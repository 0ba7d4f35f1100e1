"""Machine learning counterparts of the rule-based scores: churn risk and trial conversion."""
