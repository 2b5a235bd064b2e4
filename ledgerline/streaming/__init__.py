"""Incremental jobs built on Structured Streaming.

New landing files are discovered by a file stream (its checkpoint remembers
which files were processed, across stops and restarts) and processed in
``foreachBatch``.  Every write of a micro-batch is idempotent - it replaces
exactly the folder or partitions owned by that batch - so a batch replayed
after a failure before its commit leaves the tables unchanged.
"""
