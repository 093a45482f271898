"""Streaming reads of raw snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.cleaning import parse_snapshots
from pricelens.schema import RAW_SCHEMA


def raw_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Raw snapshots of the Parquet tables in ``folder`` whose names match ``pattern``,
    read as a stream with the declared raw schema. A table is a single file or a folder
    of part files. Files are picked up as they appear, in any order.

    A micro-batch takes all waiting files, or at most ``files_per_batch`` of them, or as many as
    ``bytes_per_batch`` allows (at least one). Every micro-batch has fixed costs, so many small files
    are best bounded by bytes."""
    if not set(pattern) & set("*?[{"):
        # Spark takes a streamed path without a wildcard for a folder; with one it finds files too.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def snapshot_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Cleaned, typed snapshots of :func:`raw_stream`."""
    return parse_snapshots(raw_stream(spark, folder, pattern, files_per_batch, bytes_per_batch))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish and
    re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
