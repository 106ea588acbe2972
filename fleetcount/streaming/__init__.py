"""Structured Streaming jobs: the counting pipeline, table loaders and live dashboard metrics.

Every job reads a source stream (Kafka in production, Parquet files in tests), writes
through ``foreachBatch`` or a file sink with a checkpoint under the shared folder, and is
idempotent per micro-batch, so a restart or replay neither loses nor duplicates rows.
"""
