"""Multi-step plans: the holdout study, catalog and rating feed merges."""
