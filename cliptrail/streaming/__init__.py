"""Streaming jobs that update tables incrementally.

Rows can arrive days late and must not be dropped, which rules out watermarks. Without a watermark,
Spark's state store would grow unbounded, so these jobs keep state in tables partitioned by day.
Each micro-batch reads and rewrites only the affected partitions. Batches are idempotent, so it is
safe to restart from the checkpoint.
"""
