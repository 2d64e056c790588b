"""Structured Streaming jobs: ingest, upsert and incremental monthly aggregates.

Each job reads a folder (or file) of arriving Parquet records, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point: the file source logs
which files each micro-batch took, and every sink is either Spark's exactly-once file
sink or an idempotent merge, so a batch replayed after a restart changes nothing.
"""
