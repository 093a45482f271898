"""Label dimensions kept current from a snapshot stream.

Each micro-batch takes its distinct labels, drops those that already have a
key (as committed by earlier batches) and numbers the rest above the
dimension's current maximum. The stream itself keeps no state: the committed
members are the state, and a replayed batch sees exactly the members that
preceded it, so it reproduces the same keys and no label gets two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.dimensions import number_members
from pricelens.streaming.batch_log import BatchLog

MEMBERS = "members"
# Dimension name -> snapshot column.
LABEL_COLUMNS = {
    "platform": "platform",
    "condition": "condition",
    "sale_event": "sale_event",
    "stock_status": "stock_status",
}


def batch_labels(snap: DataFrame) -> DataFrame:
    """Distinct (dimension, member_name) pairs of a batch, NULL labels left out."""
    pairs = F.array(
        *[
            F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("member_name"))
            for dim, col in LABEL_COLUMNS.items()
        ]
    )
    return (
        snap.select(F.explode(pairs).alias("m"))
        .select("m.dimension", "m.member_name")
        .filter(F.col("member_name").isNotNull())
        .distinct()
    )


def add_members(labels: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Keys for the labels not yet members, above each dimension's maximum,
    numbered for all four dimensions in one pass."""
    new = labels
    offset = F.lit(0)
    if existing is not None:
        new = labels.join(existing.select("dimension", "member_name"), ["dimension", "member_name"], "left_anti")
        # One row per dimension.
        for r in existing.groupBy("dimension").agg(F.max("member_key").alias("m")).collect():
            offset = F.when(F.col("dimension") == F.lit(r["dimension"]), F.lit(int(r["m"]))).otherwise(offset)
    keyed = number_members(new, ["member_name"], "member_key", offset, group="dimension")
    return keyed.select("dimension", "member_name", "member_key")


def start_label_members(
    stream: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain the four label dimensions from a snapshot stream."""
    spark = stream.sparkSession
    log = BatchLog(spark, root)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        existing = log.read(MEMBERS, before=batch_id)
        log.commit(batch_id, {MEMBERS: add_members(batch_labels(df), existing)})

    # A micro-batch computes every column of its stream, so only those that count are passed on.
    labels = stream.select(*LABEL_COLUMNS.values())
    writer = labels.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_label_members(spark: SparkSession, root: str) -> DataFrame:
    """Every member with the key it was given when it first appeared."""
    members = BatchLog(spark, root).read(MEMBERS)
    if members is None:
        raise ValueError("no batch has been processed yet")
    return members.select("dimension", "member_name", "member_key")
