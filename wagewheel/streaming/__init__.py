"""Structured Streaming jobs over landing files and the warehouse commit log.

No job uses an event-time watermark: a correction may arrive a year late and must still be paid.
For the same reason, running aggregates are stored in tables rather than Spark's state store,
where they could never be evicted. Each micro-batch is a single commit, so a stream can be
stopped and resumed at any time.
"""
