"""Each captured row kept once, however often and however late it is delivered.

The kept rows are stored sorted by buckets of their date text. Repeats have equal dates, so a micro-batch
reads only the row groups of the buckets that its own dates fall into. The stored rows are all the state there is:
Spark holds nothing between batches, and no repeat is ever too late to be recognised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.functions.joins import lookup
from pricelens.schema import RAW_COLUMNS
from pricelens.sources.warehouse import shared_folder
from pricelens.streaming.batch_log import BatchLog

KEPT = "unique_snapshots"
BUCKET, BUCKETS = "date_bucket", 64


def _marked(rows: DataFrame) -> DataFrame:
    """Rows with their bucket and a hash, which lets equal rows meet although columns may be NULL."""
    return rows.select(
        *RAW_COLUMNS,
        F.pmod(F.xxhash64("Date"), F.lit(BUCKETS)).cast("int").alias(BUCKET),
        F.xxhash64(*RAW_COLUMNS).alias("row_hash"),
    )


def unseen_rows(batch: DataFrame, kept: DataFrame | None) -> DataFrame:
    """The distinct rows of ``batch`` that ``kept`` does not hold; NULL equals NULL and every character counts."""
    rows = _marked(batch.select(*RAW_COLUMNS).distinct())
    if kept is None:
        return rows
    hashes = _marked(batch).select(BUCKET, "row_hash")
    # At most ``BUCKETS`` numbers.
    buckets = [r[0] for r in hashes.select(BUCKET).distinct().collect()]
    earlier = kept.filter(F.col(BUCKET).isin(buckets))
    # Only hashes of the whole history are compared; whole rows are read where a hash comes again.
    shared_folder(batch.sparkSession)
    again = earlier.select("row_hash").join(hashes, "row_hash", "left_semi").distinct().checkpoint(eager=True)
    a, b = rows.alias("a"), lookup(earlier, again, ["row_hash"]).alias("b")
    equal = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in RAW_COLUMNS]
    return a.join(b, reduce(lambda x, y: x & y, equal, F.col("a.row_hash") == F.col("b.row_hash")), "left_anti")


def start_unique_rows(stream: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the distinct rows of a raw snapshot stream under ``root``."""
    log = BatchLog(stream.sparkSession, root)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        new = unseen_rows(df, log.read(KEPT, before=batch_id))
        log.commit(batch_id, {KEPT: new.sortWithinPartitions(BUCKET)})

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_unique_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row kept so far, as captured."""
    kept = BatchLog(spark, root).read(KEPT)
    if kept is None:
        raise ValueError("no batch has been processed yet")
    return kept.select(*RAW_COLUMNS)


# Reference SQL (DuckDB): UNION keeps each row once.
UNIQUE_SNAPSHOTS_SQL = "SELECT * FROM price_observations UNION SELECT * FROM price_observations_late"
