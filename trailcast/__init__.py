"""trailcast: contrail-impact analytics for commercial flights on Apache Spark.

The package lands monthly flight and aircraft files, resolves airports, derives
the eleven model features, trains and compares regression models with Spark ML,
profiles the labelled data and scores each batch month, in batch or as files
arrive.  Every function takes and returns Spark DataFrames; nothing is collected
to the Spark driver except model parameters and one-row summaries.

Layout:
  sources    -- table readers, CSV readers with header mapping, partitioned sinks
  functions  -- column expressions (missing text, calendar parsing, batch months)
  operators  -- DataFrame-to-DataFrame building blocks (joins, features, stats, ML)
  plans      -- whole jobs over a folder of tables, one function per query
  streaming  -- Structured Streaming versions of landing, readiness and scoring
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
