"""Structured Streaming jobs that incrementally update result tables.

Writes are idempotent: each micro-batch writes under its own batch ID and reads only earlier batches, so a
batch replayed after a restart doesn't duplicate rows. No watermark is set, since results must include
arbitrarily late data; state is stored in RocksDB so that it can exceed available memory.
"""
