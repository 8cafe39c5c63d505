"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet`` (telemetry, persons,
person_distinct_ids). Jobs that write tables put them under the session's shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh folder per run.
"""
