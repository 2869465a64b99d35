"""Structured Streaming jobs over arriving landing files.

Every job keeps its progress in a checkpoint folder and writes through a sink
that commits each micro-batch exactly once (the Parquet file sink, or an
idempotent ``foreachBatch`` upsert keyed by the batch's keys), so a stopped
job restarts where it left off without losing or repeating output.
"""
