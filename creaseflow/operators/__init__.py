"""DataFrame -> DataFrame operators: cleaning, summaries, views, queries, checks."""
