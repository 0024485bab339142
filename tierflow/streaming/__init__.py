"""Structured Streaming versions of the layer jobs.

Progress and aggregation state live in a checkpoint folder, so a job stopped at any point
restarts where it left off: file sources remember which files they processed, file sinks
commit each micro-batch once, and aggregate tables are rewritten whole from the state, so a
replayed micro-batch writes the same table again instead of adding to it.
"""
