"""Continuous versions of the warehouse load and of the mergeable analyses.

Snapshots arrive as Parquet files in a folder, read by Structured Streaming.
Stateful aggregates are kept by Spark's state store; everything a micro-batch
writes goes to fresh folders committed under its batch id (see
:class:`~pricelens.streaming.batch_log.BatchLog`), so a batch replayed after a
failure supersedes its earlier attempt instead of adding rows twice.
"""
