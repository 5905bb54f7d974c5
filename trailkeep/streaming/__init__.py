"""Structured Streaming jobs.

Each job takes a ``StreamRun`` and returns the started query. All jobs accept arbitrarily late
records, resume from their checkpoints and handle replayed batches idempotently.
"""
