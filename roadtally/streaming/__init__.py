"""Structured Streaming jobs. Each `start_*` function starts a job and returns its `StreamingQuery`.

The jobs share their logic with the batch jobs, and every write is idempotent under micro-batch replay. Stored
results therefore do not depend on batch boundaries or on when a job stops or crashes.
"""
