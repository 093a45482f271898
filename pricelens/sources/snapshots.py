"""Reading raw price snapshots with a declared all-text schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricelens.schema import RAW_SCHEMA


class SourceNotFoundError(FileNotFoundError):
    """The raw snapshot source does not exist."""


def read_snapshots(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """Scan raw snapshots from a file path or, with ``format='table'``, a catalog table.

    The 14-column text schema is declared, never inferred; values stay exactly
    as stored. A missing source raises :class:`SourceNotFoundError` naming it.
    """
    if format == "table":
        if not spark.catalog.tableExists(source):
            raise SourceNotFoundError(f"price snapshot source not found: table {source}")
        return spark.table(source).select(*[f.name for f in RAW_SCHEMA.fields])
    reader = spark.read.schema(RAW_SCHEMA)
    if format == "csv":
        # Text stays exactly as captured: no trimming, and an empty field is
        # empty text rather than NULL.
        reader = (
            reader.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    try:
        # Resolving the relation checks that the path exists, so a missing
        # source fails here, by name, before any job runs.
        df = reader.format(format).load(source)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            raise SourceNotFoundError(f"price snapshot source not found: {source}") from e
        raise
    return df


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one Parquet table ``<directory>/<name>.parquet``."""
    path = f"{directory.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            raise SourceNotFoundError(f"table not found: {path}") from e
        raise


def snapshots_path(directory: str, name: str = "price_observations") -> str:
    """Path of a snapshot table stored as ``<directory>/<name>.parquet``."""
    return f"{directory.rstrip('/')}/{name}.parquet"
