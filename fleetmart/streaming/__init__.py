"""Structured Streaming jobs that incrementally ingest files from source directories.

Rows can arrive weeks late and none may be dropped, so a watermark could never evict state.
To avoid an unbounded state store, each job keeps its state in time-partitioned warehouse tables,
and each micro-batch reads and rewrites only the affected partitions.
"""
