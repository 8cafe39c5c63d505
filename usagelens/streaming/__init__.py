"""Continuous and incremental maintenance of the canonical tables.

* ``merge``        append-only, uuid-keyed merging shared by the batch and stream jobs
* ``incremental``  batch loads cut by ingestion time, with a commit log and restarts
* ``ingest``       Structured Streaming ingest of an export drop folder
* ``activation``   streaming activation flags with per-person state
* ``daily``        streaming daily active users accepting 30-day-late events
"""
