"""Structured Streaming jobs: enrichment, rollups, positions, notifications and message reuse.

Each job reads a stream, keeps its state in Spark's checkpointed state store or
in stored tables updated idempotently per micro-batch, and can be stopped and
restarted from its checkpoint without losing or double-counting rows.
"""
