"""Structured Streaming jobs that update tables incrementally.

Input may arrive out of order and late rows are never dropped, so there are no event-time watermarks. State is kept
small instead, and should be stored in RocksDB (see ``dealwright.session``). Every sink writes absolute values by
key, so replaying a batch after a restart is idempotent and jobs can resume from their checkpoints.
"""
