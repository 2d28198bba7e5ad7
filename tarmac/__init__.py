"""tarmac: Spark-native analytics for scheduled departures and hourly weather.

The package cleans and profiles large flight and weather tables, aligns each
departure with hourly observations across time zones, builds calendar and
trailing-history features that never look ahead, reports delay rates and
trends, and trains and evaluates delay models on time-aware splits.

Every job is a DataFrame plan; Catalyst and AQE choose the physical strategy.

Layout:
    sources    declared schemas, readers and lineage-cutting stage writes
    functions  column-level expressions (times, numbers, flags, sky text, hashes)
    operators  DataFrame-to-DataFrame building blocks (joins, windows, profiles)
    plans      end-to-end jobs taking ``(spark, data_dir)``
    models     feature preparation, MLlib estimators, metrics and searches
    streaming  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
