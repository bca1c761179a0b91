"""Structured Streaming versions of the loading and feature jobs.

Every job reads a landing folder of Parquet files as a stream and keeps its progress
in a checkpoint folder, so it can be stopped and restarted at any point. Writes are
either Spark's file sink (exactly once through its metadata log) or ``foreachBatch``
commits that are skipped when a restarted query replays a micro-batch.
"""
