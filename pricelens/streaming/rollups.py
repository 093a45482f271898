"""Continuously maintained aggregates whose final state equals a batch analysis.

The lifecycle rollup and the like-for-like event cells are sums and counts
per group. Each micro-batch commits the totals of its own rows to a
:class:`BatchLog`, and nothing is kept in Spark's state store, so the work of a
batch does not grow with the groups seen before. Reads add the totals up; every
``COMPACT_EVERY`` batches the sums so far are committed with the batch, so that
reads stay proportional to the groups, not to the history.
Means are taken only when the result is read, from the combined exact totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators import dimensions, events, lifecycle
from pricelens.streaming.batch_log import BATCH, BatchLog

GROUPS = "groups"
COMPACTED = "groups_compacted"
# Every this many micro-batches, the batch also commits all current groups as
# one compacted table, so reads merge a single snapshot with the batches since.
COMPACT_EVERY = 20


def _added_up(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of each group over all ``parts``, in the types of the parts."""
    totals = [F.sum(c).cast(kind).alias(c) for c, kind in parts.dtypes if c not in keys and c != BATCH]
    return parts.groupBy(*keys).agg(*totals)


def _groups_as_of(log: BatchLog, keys: list[str], before: int | None = None) -> DataFrame | None:
    """Each group's totals over the batches committed below ``before``: the newest
    compacted sums, and those of later batches."""
    compacted = log.parts(COMPACTED, before=before)
    since = None
    pieces = []
    if compacted:
        since = max(compacted)
        pieces.append(log.spark.read.parquet(compacted[since]))
    changes = log.read(GROUPS, before=before, after=since)
    if changes is not None:
        pieces.append(changes)
    if not pieces:
        return None
    merged = pieces[0] if len(pieces) == 1 else pieces[0].unionByName(pieces[1])
    return _added_up(merged, keys)


def _start_totals(
    stream: DataFrame,
    totals: Callable[[DataFrame], DataFrame],
    keys: list[str],
    root: str,
    checkpoint: str,
    available_now: bool,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    log = BatchLog(stream.sparkSession, root)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        own = totals(df)
        tables = {GROUPS: own}
        if batch_id > 0 and batch_id % compact_every == 0:
            earlier = _groups_as_of(log, keys, before=batch_id)
            tables[COMPACTED] = own if earlier is None else _added_up(earlier.unionByName(own), keys)
        log.commit(batch_id, tables)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_groups(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """Each group's totals across all committed batches."""
    return _groups_as_of(BatchLog(spark, root), keys)


# Daily lifecycle rollup


def lifecycle_totals(snap: DataFrame) -> DataFrame:
    """Per lifecycle group: discount sum and count. Rows without a discount are
    kept (with count 0) because their dates still set the first sighting."""
    rows = snap.filter(
        F.col("snapshot_date").isNotNull()
        & F.col("product_category").isNotNull()
        & F.col("model_name").isNotNull()
    )
    return rows.groupBy(*lifecycle.LIFECYCLE_KEYS).agg(
        F.sum("discount_pct").alias("discount_sum"),
        F.count("discount_pct").alias("source_row_count"),
    )


def start_lifecycle_rollup(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain the daily lifecycle rollup from a snapshot stream."""
    # A micro-batch computes every column of its stream, so only those that count are passed on.
    return _start_totals(
        stream.select(*lifecycle.LIFECYCLE_KEYS, "discount_pct"), lifecycle_totals, list(lifecycle.LIFECYCLE_KEYS), root, checkpoint, available_now
    )


def read_lifecycle_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The rollup as :func:`pricelens.operators.lifecycle.product_lifecycle` would
    return it over every snapshot processed so far; ages count from the
    first sighting across all batches."""
    groups = current_groups(spark, root, list(lifecycle.LIFECYCLE_KEYS))
    if groups is None:
        raise ValueError("no batch has been processed yet")
    seen = groups.groupBy("product_category", "model_name").agg(
        F.min("snapshot_date").alias("first_seen_date")
    )
    products = dimensions.number_members(seen, ["product_category", "model_name"], "product_key", 0)
    return lifecycle.lifecycle_from_groups(
        groups.filter(F.col("source_row_count") > 0), products
    )


# Like-for-like event cells


def start_event_lift(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain like-for-like event cell totals from a snapshot stream."""
    columns = ("snapshot_date", "product_category", "model_name", "platform", "condition", "sale_event", "discount_pct")
    return _start_totals(
        stream.select(*columns), events.event_cells, [*events.CELL_KEYS, "sale_event"], root, checkpoint, available_now
    )


def read_event_lift(spark: SparkSession, root: str) -> DataFrame:
    """Controlled event lift over every snapshot processed so far: a baseline
    cell that arrived after its event cell still matches it."""
    cells = current_groups(spark, root, [*events.CELL_KEYS, "sale_event"])
    if cells is None:
        raise ValueError("no batch has been processed yet")
    return events.lift_from_cells(cells)
