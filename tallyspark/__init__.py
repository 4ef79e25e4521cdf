"""tallyspark: batch and streaming analytics over ratings, people, weather,
purchases, book text and a co-appearance graph, written as Spark DataFrame
jobs.

Layout:

* ``sources``    parse raw tables into typed, validated DataFrames (with
                 quarantine of bad lines) and write landed tables.
* ``functions``  column-expression helpers (tokenisers, parsers, time units).
* ``operators``  reusable DataFrame operators: keyed statistics, top-k,
                 ordered scans, graph search, cosine similarity, splits,
                 table merges.
* ``plans``      the named jobs; each takes ``(spark, data_dir, ...)`` and
                 returns a DataFrame.
* ``streaming``  Structured Streaming jobs with checkpointed, restartable
                 sinks.
"""

__version__ = "0.1.0"
