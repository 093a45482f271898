"""Intermediate tables in the folder that the driver and all executors share.

Iterative jobs write each step here and read it back, so that a lost executor
costs a read and not the recomputation of every earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.warehouse import workspace


class Scratch:
    """Tables of one run, each written once under a new folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = workspace(spark, name)
        self._made: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self.root}/{len(self._made)}"
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before_last(self) -> None:
        """Delete the table written before the last one; its readers are done."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(self._made[-2])
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
