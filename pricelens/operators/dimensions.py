"""Star-schema dimensions: calendar, products and the four label dimensions.

Each refresh keeps every published member unchanged and adds what is new, so
keys, once given, never change. New members get the integer keys just above
the current maximum (see :func:`assign_surrogate_keys`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import calendar_attributes, timestamp_literal
from pricelens.operators import duckdb_sql as q
from pricelens.sources.warehouse import shared_folder
from pricelens.schema import (
    DIMENSION_SCHEMAS,
    DIM_DATE_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    LABEL_DIMENSIONS,
    label_dimension_schema,
)

# Hash buckets over which new members are numbered in parallel.
KEY_BUCKETS = 64


class NoValidDateError(ValueError):
    """The snapshots hold no valid date, so the calendar cannot be built."""


def _ts(run_ts: dt.datetime) -> Column:
    return timestamp_literal(run_ts)


def empty_dimension(spark: SparkSession, name: str) -> DataFrame:
    """An empty dimension table with the declared schema."""
    return spark.createDataFrame([], DIMENSION_SCHEMAS[name])


def product_seen_dates(snap: DataFrame) -> DataFrame:
    """First and last valid snapshot date per (category, model), over rows whose
    category, model and date are all present."""
    return (
        snap.filter(
            F.col("product_category").isNotNull()
            & F.col("model_name").isNotNull()
            & F.col("snapshot_date").isNotNull()
        )
        .groupBy("product_category", "model_name")
        .agg(
            F.min("snapshot_date").alias("first_seen_date"),
            F.max("snapshot_date").alias("last_seen_date"),
        )
    )


def max_key(existing: DataFrame | None, key: str) -> int:
    """Largest key of a dimension, 0 when it is empty or absent."""
    if existing is None:
        return 0
    value = existing.agg(F.max(key)).first()[0]
    return int(value or 0)


def number_members(
    new: DataFrame,
    natural_key: Sequence[str],
    key: str,
    offset: int | Column,
    buckets: int = KEY_BUCKETS,
    group: str | None = None,
) -> DataFrame:
    """Give each row of ``new`` (distinct natural keys) a key from ``offset + 1`` to
    ``offset + n``, one each.

    Members are spread over hash buckets of their natural key and numbered
    inside each bucket in natural-key order; each bucket's keys start after the
    members of all lower buckets. No step moves all members into one task,
    and rerunning on the same members gives the same keys.

    With ``group``, members are numbered separately per value of that column,
    and ``offset`` may be a column giving each group's starting point.
    """
    nk = list(natural_key)
    part = [group] if group else []
    shared_folder(new.sparkSession)
    # The members are read twice (numbered, and counted per bucket). A reliable
    # checkpoint in the shared folder evaluates their source once, survives the
    # loss of executors and, unlike a cache, holds no memory after the run.
    bucketed = new.withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in part + nk]), F.lit(buckets))
    ).checkpoint(eager=True)
    numbered = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*part, "_bucket").orderBy(*nk))
    )
    # At most ``buckets`` rows per group: each bucket's size and the number of
    # members before it.
    sizes = numbered.groupBy(*part, "_bucket").agg(F.max("_pos").alias("_size"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(*part)
                .orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*part, "_bucket", "_start")
    base = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        numbered.join(F.broadcast(starts), part + ["_bucket"])
        .withColumn(key, (base + F.col("_start") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_pos", "_start")
    )


def assign_surrogate_keys(
    candidates: DataFrame,
    existing: DataFrame | None,
    natural_key: Sequence[str],
    key: str,
) -> DataFrame:
    """Existing members keep their keys; candidates not yet present get keys above
    the current maximum.

    Returns the natural key columns, ``key`` and ``is_new`` for every existing
    and new member. ``candidates`` may hold repeats and NULLs; NULL natural
    keys never become members. Matching is exact and case-sensitive.
    """
    nk = list(natural_key)
    cand = candidates.select(*nk).dropna().distinct()
    if existing is None:
        new = cand
        old = None
    else:
        new = cand.join(existing.select(*nk), nk, "left_anti")
        old = existing.select(*nk, key).withColumn("is_new", F.lit(False))
    numbered = number_members(new, nk, key, max_key(existing, key)).withColumn(
        "is_new", F.lit(True)
    )
    numbered = numbered.select(*nk, key, "is_new")
    return numbered if old is None else old.unionByName(numbered)


def date_bounds(snap: DataFrame) -> tuple[dt.date, dt.date]:
    """Earliest and latest valid snapshot date; raises when there is none."""
    lo, hi = snap.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if lo is None:
        raise NoValidDateError("no valid snapshot date: the calendar cannot be built")
    return lo, hi


def calendar(spark: SparkSession, start: dt.date, end: dt.date, run_ts: dt.datetime) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(day.alias("date_key"))
        .select("date_key", *calendar_attributes("date_key"), _ts(run_ts).alias("created_at"))
    )


def dim_date(
    snap: DataFrame,
    existing: DataFrame | None,
    run_ts: dt.datetime,
    bounds: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Calendar dimension: every existing day unchanged, plus each day from the
    earliest valid date to 31 December of the latest date's year not yet present.

    Raises :class:`NoValidDateError` when no date is valid. ``bounds`` may pass
    the date range when the caller has already computed it.
    """
    spark = snap.sparkSession
    lo, hi = bounds if bounds is not None else date_bounds(snap)
    days = calendar(spark, lo, dt.date(hi.year, 12, 31), run_ts)
    if existing is None:
        return _conform(days, DIM_DATE_SCHEMA)
    new = days.join(existing.select("date_key"), "date_key", "left_anti")
    return _conform(existing, DIM_DATE_SCHEMA).unionByName(_conform(new, DIM_DATE_SCHEMA))


def dim_product(
    snap: DataFrame,
    existing: DataFrame | None,
    run_ts: dt.datetime,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Upsert products from their first and last seen dates.

    Known products keep key and ``created_at``; their seen dates only widen
    (a NULL side takes the other's value) and ``updated_at`` is stamped only
    when a date changed. New products get fresh keys, the run's ``created_at``
    and a NULL ``updated_at``. Nothing is deleted. ``seen`` may pass
    :func:`product_seen_dates` when the caller has it.
    """
    nk = ["product_category", "model_name"]
    src = seen if seen is not None else product_seen_dates(snap)
    stamp = _ts(run_ts)
    if existing is None:
        new = number_members(src, nk, "product_key", 0)
        return _conform(
            new.withColumn("created_at", stamp).withColumn("updated_at", F.lit(None).cast("timestamp")),
            DIM_PRODUCT_SCHEMA,
        )
    s = src.select(
        *nk, F.col("first_seen_date").alias("_sf"), F.col("last_seen_date").alias("_sl")
    )
    merged = existing.join(s, nk, "left")
    first = F.least("first_seen_date", "_sf")
    last = F.greatest("last_seen_date", "_sl")
    changed = ~first.eqNullSafe(F.col("first_seen_date")) | ~last.eqNullSafe(F.col("last_seen_date"))
    updated = merged.select(
        "product_key",
        *nk,
        first.alias("first_seen_date"),
        last.alias("last_seen_date"),
        "created_at",
        F.when(changed, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    newcomers = src.join(existing.select(*nk), nk, "left_anti")
    added = number_members(newcomers, nk, "product_key", max_key(existing, "product_key"))
    added = added.withColumn("created_at", stamp).withColumn(
        "updated_at", F.lit(None).cast("timestamp")
    )
    return _conform(updated, DIM_PRODUCT_SCHEMA).unionByName(_conform(added, DIM_PRODUCT_SCHEMA))


def label_dimension(
    snap: DataFrame,
    existing: DataFrame | None,
    run_ts: dt.datetime,
    dimension: str,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Refresh a label dimension (``dim_platform``, ``dim_condition``,
    ``dim_sale_event`` or ``dim_stock_status``): existing members unchanged, plus
    each distinct non-NULL label of the snapshots (all rows, whatever their date)
    not yet a member, with a fresh key and the run's ``created_at``.

    ``labels`` may pass the distinct labels (one column named as in snap)
    when the caller has them.
    """
    column, key, name = LABEL_DIMENSIONS[dimension]
    schema = label_dimension_schema(key, name)
    source = labels if labels is not None else snap.select(column)
    candidates = source.select(F.col(column).alias(name))
    keyed = assign_surrogate_keys(candidates, existing, [name], key)
    added = keyed.filter("is_new").select(key, name, _ts(run_ts).alias("created_at"))
    if existing is None:
        return _conform(added, schema)
    return _conform(existing, schema).unionByName(_conform(added, schema))


def label_dimensions(
    labels: DataFrame,
    existing: dict[str, DataFrame | None],
    run_ts: dt.datetime,
) -> dict[str, DataFrame]:
    """Refresh the four label dimensions at once, as :func:`label_dimension` would
    one by one, with a single numbering pass for all their new members.

    ``labels`` holds the snap label columns (``platform``, ``condition``,
    ``sale_event``, ``stock_status``), repeats allowed.
    """
    stamp = _ts(run_ts)
    candidates = None
    known = None
    for dimension, (column, key, name) in LABEL_DIMENSIONS.items():
        c = labels.select(F.lit(dimension).alias("_dim"), F.col(column).alias("_name"))
        candidates = c if candidates is None else candidates.unionByName(c)
        prior = existing.get(dimension)
        if prior is not None:
            k = prior.select(
                F.lit(dimension).alias("_dim"), F.col(name).alias("_name"), F.col(key).alias("_key")
            )
            known = k if known is None else known.unionByName(k)
    new = candidates.dropna().distinct()
    offset = F.lit(0)
    if known is not None:
        new = new.join(known.select("_dim", "_name"), ["_dim", "_name"], "left_anti")
        # The current maximum key of every dimension, in one small job.
        for r in known.groupBy("_dim").agg(F.max("_key").alias("_max")).collect():
            offset = F.when(F.col("_dim") == F.lit(r["_dim"]), F.lit(int(r["_max"] or 0))).otherwise(offset)
    numbered = number_members(new, ["_name"], "_key", offset, group="_dim").checkpoint(eager=True)
    dims = {}
    for dimension, (_, key, name) in LABEL_DIMENSIONS.items():
        schema = label_dimension_schema(key, name)
        added = numbered.filter(F.col("_dim") == F.lit(dimension)).select(
            F.col("_key").alias(key), F.col("_name").alias(name), stamp.alias("created_at")
        )
        prior = existing.get(dimension)
        dims[dimension] = (
            _conform(added, schema)
            if prior is None
            else _conform(prior, schema).unionByName(_conform(added, schema))
        )
    return dims


def dim_platform(snap: DataFrame, existing: DataFrame | None, run_ts: dt.datetime) -> DataFrame:
    """Platform dimension refresh; see :func:`label_dimension`."""
    return label_dimension(snap, existing, run_ts, "dim_platform")


def dim_condition(snap: DataFrame, existing: DataFrame | None, run_ts: dt.datetime) -> DataFrame:
    """Condition dimension refresh; see :func:`label_dimension`."""
    return label_dimension(snap, existing, run_ts, "dim_condition")


def dim_sale_event(snap: DataFrame, existing: DataFrame | None, run_ts: dt.datetime) -> DataFrame:
    """Sale-event dimension refresh; blank events are already the no-event label
    in snap, so it becomes a member. See :func:`label_dimension`."""
    return label_dimension(snap, existing, run_ts, "dim_sale_event")


def dim_stock_status(snap: DataFrame, existing: DataFrame | None, run_ts: dt.datetime) -> DataFrame:
    """Stock-status dimension refresh; see :func:`label_dimension`."""
    return label_dimension(snap, existing, run_ts, "dim_stock_status")


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast to the declared column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Reference SQL (DuckDB) for the seen dates over the raw table.
PRODUCT_SEEN_DATES_SQL = f"""{q.SNAP_CTE}
SELECT product_category, model_name, min(snapshot_date) AS first_seen_date,
       max(snapshot_date) AS last_seen_date
FROM snap
WHERE product_category IS NOT NULL AND model_name IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY product_category, model_name
"""
