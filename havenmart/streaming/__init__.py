"""Streaming jobs that update stored tables from files, corrections, API responses and outcomes.

Corrections arrive weeks late and must not be dropped, which rules out watermarks. Each stream
instead merges its micro-batches into tables that track what has been processed, and publishes all
of a batch's changes atomically in one release. Merges are idempotent, so replaying a batch after a
crash or from a new checkpoint has no effect. State is stored in tables, so snapshots include it.
"""
