"""tessera: Spark jobs for a movie-rating, event-feed, access-log, book-text and housing workload.

Every job is a plain function that takes DataFrames (or a SparkSession and a data folder) and
returns a DataFrame, so Catalyst sees one declarative plan from scan to result.  Parsing and
counting functions accept batch and streaming frames alike; sources and sinks stay at the edge.

Packages:

* ``tessera.sources``   -- readers and writers: tables, CSV, whole-text files, streams, sinks.
* ``tessera.functions`` -- column expressions: text cleaning, record parsers, time formats.
* ``tessera.operators`` -- reusable operators: joins, ranking, statistics, caller-supplied
  functions, regression and the recommender.
* ``tessera.streaming`` -- Structured Streaming jobs: running and windowed counts, stream joins,
  snapshots and retraining.
* ``tessera.plans``     -- the named queries, each a function of ``(spark, data_dir)``.
"""

__all__ = ["session"]
