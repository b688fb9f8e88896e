"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, because late-arriving rows must never be dropped. Writes are idempotent and keyed by
micro-batch id, so a batch replayed after a restart overwrites its own output, giving exactly-once results.
"""
