"""usagelens: product analytics over raw event telemetry, built on Spark DataFrames.

The package turns a raw telemetry export into a canonical event table and derives
activation, stickiness, depth, lifecycle, cohort retention, segment comparisons,
returning-user behaviour, first-week model features and a regularised return model.

Layout:
  sources/    readers with declared schemas (Parquet export, CSV export, person tables)
  functions/  reusable column expressions (time parsing, text cleaning, zones, stages)
  operators/  DataFrame -> DataFrame building blocks, one module per analysis area
  plans/      whole jobs taking (spark, data_dir), the library's runnable entry points
  streaming/  Structured Streaming and incremental (batch-merge) maintenance jobs
"""

__version__ = "0.1.0"
