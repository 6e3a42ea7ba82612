"""DataFrame operators: cleaning, effects, splits, tuning, reports and summaries."""
