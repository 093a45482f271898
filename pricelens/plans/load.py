"""The fact load: a full rebuild of the price fact from the snapshots and the
published dimensions, and the whole warehouse load from empty.

The fact is always rebuilt in full, never appended: a late snapshot can move a
product's first sighting earlier, which changes the age of all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import timestamp_literal
from pricelens.operators import checks, cleaning, fact
from pricelens.plans.refresh import FRESH_DIMENSION_COUNTS_SQL, refresh_dimensions
from pricelens.schema import DIMENSION_NAMES, FACT_COLUMNS
from pricelens.sources.warehouse import Warehouse, version_of

FACT_TABLE = "fact_price_snapshot"
SNAPSHOT_TABLE = "snapshots"


class DimensionsNotPublishedError(RuntimeError):
    """The fact cannot load before the dimensions are published."""


def stamped_fact(snap: DataFrame, dims: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """Fact rows with a unique ``price_snapshot_key``, the run's ``loaded_at`` and
    the storage-only partition column ``snapshot_year``.

    The keys come from ``monotonically_increasing_id``: unique without any
    shuffle, because the fact plan has none (every lookup is a broadcast or a
    salted join, and a retried task rewrites its whole output).
    """
    rows = fact.fact_price_snapshot(snap, dims)
    return rows.select(
        F.monotonically_increasing_id().alias("price_snapshot_key"),
        *FACT_COLUMNS,
        timestamp_literal(run_ts).alias("loaded_at"),
        F.year("date_key").alias("snapshot_year"),
    )


def typed_snapshots(snap: DataFrame, warehouse: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Parsed snapshots stored for the steps of one run, which readers of the warehouse never see.

    A run that refreshes and loads then parses the text once. Lookups over stored rows are also
    several times faster than in one plan with the parsing, whose code is too long to be optimised.
    """
    return warehouse.spark.read.parquet(warehouse.write(snap, SNAPSHOT_TABLE, version_of(run_ts)))


def reload_price_fact(
    raw: DataFrame, warehouse: Warehouse, run_ts: dt.datetime, on_written=None, snap: DataFrame | None = None
) -> DataFrame:
    """Rebuild and publish the whole fact from ``raw`` and the published
    dimensions; return ``raw_row_count`` and ``fact_row_count``.

    Ages count from the published first-seen dates. Until the new version is
    committed, readers keep seeing the previous fact, whole. ``snap`` may pass the
    :func:`typed_snapshots` of ``raw`` when the caller has them.
    """
    dims = warehouse.tables(DIMENSION_NAMES)
    if dims is None:
        raise DimensionsNotPublishedError("publish the dimensions before loading the fact")
    rows = stamped_fact(cleaning.parse_snapshots(raw) if snap is None else snap, dims, run_ts)
    stored = warehouse.publish(
        {FACT_TABLE: rows},
        version_of(run_ts),
        run_ts,
        partition_by={FACT_TABLE: ("snapshot_year",)},
        on_written=on_written,
    )[FACT_TABLE]
    return checks.reconcile_row_counts(raw, stored)


def warehouse_etl_run(raw: DataFrame, warehouse: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Whole load into an empty warehouse: six dimensions from scratch (keys start
    at 1), published first, then the fact; returns the row count of each table."""
    snap = cleaning.parse_snapshots(raw)
    refresh_dimensions(snap, warehouse, run_ts, existing={})
    reload_price_fact(raw, warehouse, run_ts)
    tables = warehouse.tables((*DIMENSION_NAMES, FACT_TABLE))
    return checks.table_row_counts(tables)


def stored_fact(warehouse: Warehouse) -> DataFrame:
    """The current fact with its declared columns (storage columns dropped)."""
    return warehouse.table(FACT_TABLE).select(*FACT_COLUMNS)


def stage_snapshots(raw: DataFrame, warehouse: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Store the cleaned, typed snapshots once, partitioned by month of the
    snapshot date, and return them as stored.

    Analyses that run repeatedly can then read typed columns, with filters on
    dates and labels pushed into the Parquet scan and month partitions pruned,
    instead of parsing the raw text again. Rows without a valid date go to a
    partition of their own; no row is dropped.
    """
    snap = cleaning.parse_snapshots(raw).withColumn(
        "snapshot_month", F.date_format("snapshot_date", "yyyy-MM")
    )
    return warehouse.publish(
        {SNAPSHOT_TABLE: snap},
        version_of(run_ts),
        run_ts,
        partition_by={SNAPSHOT_TABLE: ("snapshot_month",)},
    )[SNAPSHOT_TABLE].drop("snapshot_month")


def staged_snapshots(warehouse: Warehouse) -> DataFrame:
    """The typed snapshots stored by :func:`stage_snapshots`."""
    return warehouse.table(SNAPSHOT_TABLE).drop("snapshot_month")


# Reference SQL (DuckDB): the reload reports the raw and loadable row counts;
# the whole load from empty reports the fresh dimension and fact row counts;
# staging stores exactly the parsed snapshots.
RELOAD_PRICE_FACT_SQL = checks.RECONCILE_ROW_COUNTS_SQL
WAREHOUSE_ETL_RUN_SQL = (
    f"{FRESH_DIMENSION_COUNTS_SQL}\nUNION ALL\n"
    f"SELECT 'fact_price_snapshot', (SELECT fact_row_count FROM ({checks.RECONCILE_ROW_COUNTS_SQL}))"
)
STAGE_SNAPSHOTS_SQL = cleaning.PARSE_SNAPSHOTS_SQL
