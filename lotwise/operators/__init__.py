"""DataFrame-to-DataFrame operators: cleaning, summaries, trends, recommender,
grid browsing, change-feed merging, region checks and contact scoring."""
