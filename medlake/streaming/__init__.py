"""Incremental jobs fed by Structured Streaming.

Each job reads a folder where new files arrive, and maintains a published
table with ``foreachBatch``.  Every merge is idempotent (a maximum of maxima),
so a micro-batch replayed after a restart rewrites the same rows; the stream
checkpoint records which files were processed, so none is lost or read twice.
"""
