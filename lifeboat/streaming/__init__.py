"""Structured Streaming versions of the incremental jobs.

Each job reads its input as a file stream (a folder, or a glob, that files
arrive in), keeps its progress in a checkpoint folder, and writes through a
sink that is exactly-once across restarts: Spark's parquet file sink, or a
``foreachBatch`` writer that replaces the folder of its batch id, so a batch
replayed after a failure overwrites its own earlier attempt.
"""
