"""Built-in jobs that read a data folder: ``job(spark, data_dir)`` returns the job's result.

Jobs that write take an output folder, ``out``, which defaults to a new folder under
``spark.checkpoint.dir``. Streaming jobs process all available rows and then stop.

When rerun with the same ``out``, streams, replays and imports process new data incrementally.
If the input has changed, exports and other snapshots are written as new versions (``<name>_v2`` and
so on) alongside the earlier ones. Captured topics are never overwritten, so publishing changed
input to one is rejected. Numbered backfills are immutable once published.

Where a job's result can be expressed in SQL, the adjacent ``<JOB>_SQL`` constant holds a DuckDB
reference query that the tests validate the job against.
"""
