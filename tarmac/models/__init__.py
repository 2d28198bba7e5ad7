"""Feature preparation, MLlib estimators, metrics and parameter searches."""
