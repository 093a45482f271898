"""Per-micro-batch tables with exactly-once visibility.

A micro-batch ``n`` writes each of its outputs to a fresh folder and commits
them together as ``<name>@<n>``. If the batch is replayed (after a failure,
Structured Streaming re-runs it with the same input and state), the replay
commits new folders under the same names and readers take the newest attempt,
so nothing is counted twice and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.warehouse import Warehouse

BATCH = "_batch"


class BatchLog:
    """Per-batch tables stored in a :class:`Warehouse` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)

    @staticmethod
    def _name(table: str, batch_id: int) -> str:
        return f"{table}@{batch_id:012d}"

    def parts(self, table: str, before: int | None = None, after: int | None = None) -> dict[int, str]:
        """Batch id -> folder of the newest committed attempt, for batches below
        ``before`` and above ``after``."""
        out = {}
        for name, path in self.warehouse.current_paths().items():
            base, _, batch = name.partition("@")
            if base == table and batch:
                b = int(batch)
                if (before is None or b < before) and (after is None or b > after):
                    out[b] = path
        return out

    def read(self, table: str, before: int | None = None, after: int | None = None) -> DataFrame | None:
        """All committed batches of ``table`` between ``after`` and ``before``
        (exclusive), or None when there are none."""
        paths = list(self.parts(table, before, after).values())
        return self.spark.read.parquet(*paths) if paths else None

    def latest(self, table: str, before: int | None = None) -> DataFrame | None:
        """The table as committed by the newest batch (below ``before``)."""
        parts = self.parts(table, before)
        return self.spark.read.parquet(parts[max(parts)]) if parts else None

    def write(self, batch_id: int, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write a table for ``batch_id`` (each row tagged with it), not yet visible; returns its folder."""
        return self.warehouse.write(df.withColumn(BATCH, F.lit(batch_id)), self._name(table, batch_id), "b", partition_by)

    def commit(
        self,
        batch_id: int,
        tables: dict[str, DataFrame | str],
        at: dt.datetime | None = None,
        partition_by: dict[str, tuple[str, ...]] | None = None,
    ) -> None:
        """Write every table for ``batch_id`` that is not yet a folder from :meth:`write`, then commit them together."""
        written = {
            self._name(table, batch_id): df if isinstance(df, str) else self.write(batch_id, table, df, (partition_by or {}).get(table, ()))
            for table, df in tables.items()
        }
        stamp = at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        self.warehouse.commit(written, stamp)
