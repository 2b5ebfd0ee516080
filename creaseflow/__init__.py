"""creaseflow: ball-by-ball cricket analytics on Spark.

The package cleans raw match and delivery feeds (keeping every raw value beside
its standard twin), profiles and validates them with PASS / WARN / FAIL reports,
rolls them up into match, innings, team, batting and bowling summaries, answers
leaderboard, ranking, toss and dashboard queries, and keeps live ball-by-ball
state from a streaming feed.  Every operator is a DataFrame function that
Catalyst plans and Spark executes, so the same code runs on a laptop and on a
large cluster.

Layout:
    functions/  column expressions shared by all operators (rates, flags, labels)
    sources/    readers and writers: declared-schema input, publishing, fingerprints
    operators/  DataFrame -> DataFrame building blocks (cleaning, summaries, checks...)
    plans/      end-to-end jobs over a data folder and the pipeline that publishes
    streaming/  Structured Streaming jobs for arriving files and the live feed
"""

__version__ = "0.1.0"
