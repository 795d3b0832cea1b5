"""Structured Streaming jobs that incrementally update tables as logs and model responses arrive.

Audit entries can arrive days late and are often duplicated, and none may be dropped. No watermark
can guarantee that, and without one Spark's state store would grow unbounded on the executors. State
is therefore kept in Parquet tables: each micro-batch is aggregated, compared with the stored rows
for its keys, and written as a single tagged commit. Writes are idempotent: a batch replayed after a
failure is skipped because its tag is already committed.
"""
