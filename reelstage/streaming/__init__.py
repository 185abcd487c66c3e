"""Structured Streaming jobs that incrementally update staged tables and totals as files arrive.

Each job takes a streaming feed and an output directory, checkpoints to that directory, and returns
the running query. Rows are processed exactly once across restarts. Late rows are never dropped,
and only review-to-log matching depends on arrival order.
"""
