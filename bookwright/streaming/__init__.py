"""Structured Streaming versions of the incremental jobs.

Each stream reads a table folder with ``readStream``, keeps its state in the
checkpoint under the cluster's shared ``spark.checkpoint.dir`` and writes each
micro-batch's changes to an append-only log, one partition per batch id, so a
replayed batch overwrites its own output and nothing is applied twice.  The
final result is a batch read of that log.
"""
