"""Structured Streaming jobs: the relay over newly landed polls and incrementally kept tables.

All of them read landed files with a declared schema, keep a checkpoint below the cluster's
shared folder, and make their sinks idempotent so a replayed micro-batch changes nothing.
"""
