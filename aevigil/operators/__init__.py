"""DataFrame-to-DataFrame operators: summaries, views, merges, corrections, checks."""
