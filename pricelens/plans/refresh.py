"""The dimension refresh: all six dimensions from one pass over the snapshots,
published together or not at all.

The snapshots are scanned once into a small summary (one row per distinct
combination of the six labels, with the first and last valid date). The
summary is checkpointed to the shared folder, which cuts its lineage, and
every dimension is derived from it, so a refresh costs one scan of the source
however many dimensions it maintains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators import dimensions
from pricelens.operators.duckdb_sql import SNAP_CTE
from pricelens.schema import DIMENSION_NAMES, LABEL_DIMENSIONS
from pricelens.sources.warehouse import Warehouse, shared_folder, version_of

LABELS = ("product_category", "model_name", "platform", "condition", "sale_event", "stock_status")


def label_summary(snap: DataFrame) -> DataFrame:
    """First and last valid date per distinct combination of the six labels
    (rows with an unusable date count for their labels, not their dates)."""
    return snap.groupBy(*LABELS).agg(
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
    )


def build_dimensions(
    snap: DataFrame,
    existing: dict[str, DataFrame | None],
    run_ts: dt.datetime,
    require_dates: bool = True,
    seen_before: tuple[dt.date, dt.date] | None = None,
    summary: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The six refreshed dimensions (not yet stored).

    Raises :class:`~pricelens.operators.dimensions.NoValidDateError` before
    anything is written when no snapshot has a valid date, unless
    ``require_dates`` is false, in which case the calendar stays as it was
    (a micro-batch may hold no valid date). ``seen_before`` gives the first and last
    date of earlier snapshots, so that the calendar has no gap between them and these. ``summary`` may pass the stored
    :func:`label_summary` when the caller has it.
    """
    spark = snap.sparkSession
    shared_folder(spark)
    if summary is None:
        summary = label_summary(snap).checkpoint(eager=True)
    lo, hi = summary.agg(F.min("first_seen_date"), F.max("last_seen_date")).first()
    if lo is None and require_dates:
        raise dimensions.NoValidDateError("no valid snapshot date: refresh stopped before writing")
    if seen_before is not None:
        lo, hi = min(lo or seen_before[0], seen_before[0]), max(hi or seen_before[1], seen_before[1])
    seen = (
        summary.filter(
            F.col("product_category").isNotNull()
            & F.col("model_name").isNotNull()
            & F.col("first_seen_date").isNotNull()
        )
        .groupBy("product_category", "model_name")
        .agg(
            F.min("first_seen_date").alias("first_seen_date"),
            F.max("last_seen_date").alias("last_seen_date"),
        )
    )
    if lo is None:
        calendar = existing.get("dim_date")
        if calendar is None:
            calendar = dimensions.empty_dimension(spark, "dim_date")
    else:
        calendar = dimensions.dim_date(summary, existing.get("dim_date"), run_ts, bounds=(lo, hi))
    dims = {
        "dim_date": calendar,
        "dim_product": dimensions.dim_product(summary, existing.get("dim_product"), run_ts, seen=seen),
    }
    labels = summary.select(*[column for column, _, _ in LABEL_DIMENSIONS.values()])
    dims.update(dimensions.label_dimensions(labels, existing, run_ts))
    return dims


def refresh_dimensions(
    snap: DataFrame,
    warehouse: Warehouse,
    run_ts: dt.datetime,
    existing: dict[str, DataFrame | None] | None = None,
    on_written=None,
) -> dict[str, DataFrame]:
    """Refresh and publish all six dimensions together; return them as stored.

    ``existing`` is the state to refresh over; by default the warehouse's
    current dimensions (none, when nothing was published yet). On any failure
    nothing is published, the previous dimensions stay current and the error
    is raised again. Rerunning on the same input changes nothing: members,
    keys, seen dates and stamps are all reproduced.
    """
    if existing is None:
        existing = warehouse.tables(DIMENSION_NAMES) or {}
    dims = build_dimensions(snap, existing, run_ts)
    return warehouse.publish(dims, version_of(run_ts), run_ts, on_written=on_written)


def _member_counts_sql(with_prior: bool) -> str:
    """Reference SQL (DuckDB): row counts of the six dimensions a refresh publishes."""
    def union(prior: str, column: str, fresh: str) -> str:
        return f"(SELECT {column} FROM {prior}) UNION ({fresh})" if with_prior else fresh

    dates = (
        "SELECT CAST(unnest(generate_series(min(snapshot_date), "
        "make_date(year(max(snapshot_date)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d FROM snap"
    )
    products = (
        "SELECT DISTINCT product_category, model_name FROM snap WHERE product_category IS NOT NULL "
        "AND model_name IS NOT NULL AND snapshot_date IS NOT NULL"
    )
    parts = [
        ("dim_date", union("dim_date_prior", "date_key", dates)),
        ("dim_product", union("dim_product_prior", "product_category, model_name", products)),
    ]
    for dim, column in (
        ("dim_platform", "platform"),
        ("dim_condition", '"condition"'),
        ("dim_sale_event", "sale_event"),
        ("dim_stock_status", "stock_status"),
    ):
        name = dim.removeprefix("dim_") + "_name"
        fresh = f"SELECT DISTINCT {column} FROM snap WHERE {column} IS NOT NULL"
        parts.append((dim, union(f"{dim}_prior", name, fresh)))
    body = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, (SELECT count(*) FROM ({s})) AS row_count" for n, s in parts)
    return f"{SNAP_CTE}\n{body}"


REFRESH_DIMENSIONS_SQL = _member_counts_sql(True)
FRESH_DIMENSION_COUNTS_SQL = _member_counts_sql(False)
