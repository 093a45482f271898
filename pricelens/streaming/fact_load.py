"""Continuous fact loading with age correction.

Per micro-batch ``n``:

1. the batch's snapshots are staged (labels and measures, tagged with their
   origin batch), and every later step reads them as stored;
2. the six dimensions are refreshed with the batch over the state committed by
   the batches before ``n`` (keys never change; seen dates only widen);
3. the batch's fact rows are resolved against the refreshed dimensions;
4. for every product whose first sighting moved earlier, all its staged rows
   of earlier batches (read from its hash bucket only) are resolved again, so
   their ages count from the new first sighting;
5. dimensions, staged rows, fact rows and the list of re-aged products are
   committed together under ``n``.

A fact row of origin ``o`` for product ``p`` is current in the part written
by batch ``max(o, r)``, ``r`` being the last batch that re-aged ``p``; reads
keep exactly those rows. Ages are thus rewritten only for products whose
first sighting changed, and a replayed batch recomputes the same parts from
the same committed state.

Every ``COMPACT_EVERY`` batches, the batch also commits the fact as it stands
(superseded copies dropped) as one compacted table. Reads then take that
snapshot, minus the rows of products re-aged after it, plus the later parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.functions.joins import lookup
from pricelens.operators import fact
from pricelens.plans.refresh import build_dimensions
from pricelens.schema import DIMENSION_NAMES, FACT_COLUMNS
from pricelens.streaming.batch_log import BATCH, BatchLog

STAGED = "staged"
FACT = "fact"
REAGED = "reaged_products"
ORIGIN = "origin_batch"
# Staged rows carry a hash bucket of their product and are stored sorted by it,
# so the Parquet row-group statistics let a re-ageing of a few products skip
# the row groups of every other bucket.
PRODUCT_BUCKET = "product_bucket"
PRODUCT_BUCKETS = 64
COMPACTED = "fact_compacted"
COMPACT_EVERY = 20


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def _product_bucket(buckets: int = PRODUCT_BUCKETS):
    return F.pmod(F.xxhash64("product_category", "model_name"), F.lit(buckets))


def _current(
    compacted: DataFrame | None, since: int | None, parts: DataFrame | None, reaged: DataFrame
) -> DataFrame:
    """The current fact rows (fact columns and origin) from a compacted snapshot
    as of batch ``since`` (or none), the parts of later batches and the re-aged
    products of every batch."""
    last_reaged = reaged.groupBy("product_key").agg(F.max(BATCH).alias("_reaged"))
    pieces = []
    if compacted is not None:
        pieces.append(compacted.withColumn(BATCH, F.lit(since)).withColumn("_snapshot", F.lit(True)))
    if parts is not None:
        pieces.append(parts.withColumn("_snapshot", F.lit(False)))
    rows = pieces[0] if len(pieces) == 1 else pieces[0].unionByName(pieces[1])
    marked = lookup(rows, last_reaged, ["product_key"], how="left")
    resolved_in = F.greatest(F.col(ORIGIN), F.coalesce(F.col("_reaged"), F.lit(-1)))
    keep = F.when(F.col("_snapshot"), resolved_in <= F.col(BATCH)).otherwise(
        F.col(BATCH) == resolved_in
    )
    return marked.filter(keep).select(*FACT_COLUMNS, ORIGIN)


def _state(log: BatchLog, before: int | None = None):
    """Newest compacted snapshot below ``before`` with its batch id, and the fact
    parts committed after it."""
    snapshots = log.parts(COMPACTED, before=before)
    since = max(snapshots) if snapshots else None
    compacted = log.spark.read.parquet(snapshots[since]).drop(BATCH) if snapshots else None
    return compacted, since, log.read(FACT, before=before, after=since)


def process_batch(
    log: BatchLog, snap: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Load one micro-batch of cleaned snapshots (see the module documentation)."""
    held: list[DataFrame] = []
    try:
        _load_batch(log, snap, batch_id, compact_every, held)
    finally:
        for df in held:
            df.unpersist()


def _load_batch(
    log: BatchLog, snap: DataFrame, batch_id: int, compact_every: int, held: list[DataFrame]
) -> None:
    """Load the batch; tables persisted on the way are added to ``held``."""

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return held[-1]

    staged = log.write(
        batch_id,
        STAGED,
        snap.withColumns({ORIGIN: F.lit(batch_id), PRODUCT_BUCKET: _product_bucket()}).sortWithinPartitions(PRODUCT_BUCKET),
    )
    snap = log.spark.read.parquet(staged).drop(BATCH)
    previous = {name: log.latest(name, before=batch_id) for name in DIMENSION_NAMES}
    previous = {k: (v.drop(BATCH) if v is not None else None) for k, v in previous.items()}
    dims = build_dimensions(snap, previous, _now(), require_dates=False)
    dims = {k: hold(v) for k, v in dims.items()}

    # Products whose first sighting moved earlier. A product new in this batch
    # has no staged history, so only products seen before can need re-ageing.
    products = dims["dim_product"].select("product_key", "product_category", "model_name", "first_seen_date")
    if previous["dim_product"] is not None:
        before = previous["dim_product"].select(
            "product_key", F.col("first_seen_date").alias("_was")
        )
        moved = products.join(before, "product_key").filter(
            F.col("first_seen_date") < F.col("_was")
        )
    else:
        moved = products.limit(0)
    moved = hold(
        moved.select(
            "product_key", "product_category", "model_name", _product_bucket().alias(PRODUCT_BUCKET)
        )
    )
    # The moved products (a subset of the product dimension) name the staged
    # buckets to read; everything else of the history is pruned.
    moved_buckets = sorted({r[0] for r in moved.select(PRODUCT_BUCKET).distinct().collect()})

    rows = fact.fact_price_snapshot(snap, dims, carry=(ORIGIN,))
    history = log.read(STAGED, before=batch_id) if moved_buckets else None
    if history is not None:
        in_moved_buckets = history.filter(F.col(PRODUCT_BUCKET).isin(moved_buckets)).drop(BATCH)
        history_of_moved = lookup(
            in_moved_buckets,
            moved.select("product_category", "model_name"),
            ["product_category", "model_name"],
        )
        rows = rows.unionByName(fact.fact_price_snapshot(history_of_moved, dims, carry=(ORIGIN,)))
    tables = {
        **dims,
        STAGED: staged,
        FACT: rows,
        REAGED: moved.select("product_key"),
    }
    if batch_id > 0 and batch_id % compact_every == 0:
        compacted, since, parts = _state(log, before=batch_id)
        this_part = rows.withColumn(BATCH, F.lit(batch_id))
        parts = this_part if parts is None else parts.unionByName(this_part)
        this_reaged = moved.select("product_key").withColumn(BATCH, F.lit(batch_id))
        earlier_reaged = log.read(REAGED, before=batch_id)
        reaged = this_reaged if earlier_reaged is None else earlier_reaged.unionByName(this_reaged)
        tables[COMPACTED] = _current(compacted, since, parts, reaged)
    log.commit(batch_id, tables)


def start_fact_load(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Load the fact continuously from a snapshot stream into ``root``."""
    log = BatchLog(stream.sparkSession, root)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(log, df, batch_id, compact_every)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The current fact: each row from the part that last resolved it (or from
    the newest compacted snapshot, when no later batch re-aged its product)."""
    log = BatchLog(spark, root)
    compacted, since, parts = _state(log)
    if compacted is None and parts is None:
        raise ValueError("no batch has been processed yet")
    return _current(compacted, since, parts, log.read(REAGED)).select(*FACT_COLUMNS)


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A dimension as committed by the newest batch."""
    return BatchLog(spark, root).latest(name).drop(BATCH)
