"""All six dimensions kept current from a snapshot stream.

Each micro-batch refreshes the dimensions over the state of the batches before it and commits the
six tables together, with the first and last date seen so far, so that the calendar has no gap
whatever order the days arrive in. A batch that is processed again starts from the same state and
gives the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.plans.refresh import LABELS, build_dimensions, label_summary
from pricelens.schema import DIMENSION_NAMES, DIMENSION_SCHEMAS, LABEL_DIMENSIONS
from pricelens.sources.warehouse import shared_folder
from pricelens.streaming.batch_log import BATCH, BatchLog

DATES = "dates_seen"


def refresh_batch(log: BatchLog, snap: DataFrame, batch_id: int, published: dict[str, DataFrame], run_ts: dt.datetime) -> None:
    """Refresh over the newest state below ``batch_id``; before the first batch that is ``published``."""
    state = {}
    for name in DIMENSION_NAMES:
        stored = log.latest(name, before=batch_id)
        state[name] = published.get(name) if stored is None else stored.drop(BATCH)
    shared_folder(snap.sparkSession)
    summary = label_summary(snap).checkpoint(eager=True)
    dates = summary.select(F.min("first_seen_date").alias("first"), F.max("last_seen_date").alias("last"))
    earlier = log.latest(DATES, before=batch_id)
    if earlier is not None:
        dates = dates.unionByName(earlier.drop(BATCH))
    first, last = dates.agg(F.min("first"), F.max("last")).first()
    dims = build_dimensions(snap, state, run_ts, require_dates=False, seen_before=None if first is None else (first, last), summary=summary)
    seen = snap.sparkSession.createDataFrame([(first, last)], "first date, last date")
    log.commit(batch_id, {**dims, DATES: seen}, run_ts)


def start_dimension_refresh(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = False, published: dict[str, DataFrame] | None = None
) -> StreamingQuery:
    """Keep the six dimensions current under ``root``, beginning with the ``published`` ones, if any."""
    log = BatchLog(stream.sparkSession, root)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        refresh_batch(log, df, batch_id, published or {}, now)

    # A micro-batch computes every column of its stream, so only those that count are passed on.
    seen = stream.select("snapshot_date", *LABELS)
    writer = seen.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six dimensions as the newest batch published them."""
    log = BatchLog(spark, root)
    return {name: log.latest(name).select(*DIMENSION_SCHEMAS[name].names) for name in DIMENSION_NAMES}


def dimension_members(dims: dict[str, DataFrame]) -> DataFrame:
    """One row per member of the six dimensions; days have no key and only products have seen dates."""
    text, key, day = (F.lit(None).cast(kind) for kind in ("string", "bigint", "date"))

    def rows(name: str, member, category=text, member_key=key, first=day, last=day) -> DataFrame:
        return dims[name].select(
            F.lit(name).alias("table_name"), category.alias("product_category"), member.alias("member_name"),
            member_key.alias("member_key"), first.alias("first_seen_date"), last.alias("last_seen_date"),
        )

    out = rows("dim_date", F.date_format("date_key", "yyyy-MM-dd")).unionByName(
        rows("dim_product", F.col("model_name"), F.col("product_category"), F.col("product_key"), F.col("first_seen_date"), F.col("last_seen_date"))
    )
    for name, (_, key_column, label) in LABEL_DIMENSIONS.items():
        out = out.unionByName(rows(name, F.col(label), member_key=F.col(key_column)))
    return out
