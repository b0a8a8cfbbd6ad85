"""Structured Streaming jobs.

Units send buffered positions days late, so no watermark can safely drop late data. Instead, each
micro-batch is merged into stored tables idempotently, regardless of batch boundaries or order.
Combined with Spark checkpointing, this prevents data loss and duplicates after a restart.
"""
