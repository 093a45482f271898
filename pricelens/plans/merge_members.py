"""Merging of dimension members that mean the same.

Spellings that differ only in case are one label, and so are the labels that mean no event. Each
label takes the spelling that most fact rows have. Members whose labels are then equal become one,
under the smallest of their keys; the stored fact is pointed at the survivors and its product ages
are counted anew, as the merged first sightings may be earlier.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import month_diff, timestamp_literal
from pricelens.functions.joins import lookup
from pricelens.plans.load import FACT_TABLE
from pricelens.schema import DIMENSION_NAMES, DIMENSION_SCHEMAS, LABEL_DIMENSIONS
from pricelens.sources.warehouse import Warehouse, version_of

# Labels that all mean that there was no sale event.
NO_EVENT_LABELS = ("none", "no event")
# Dimension -> (key column, label columns).
MEMBERS = {
    "dim_product": ("product_key", ("product_category", "model_name")),
    **{name: (key, (label,)) for name, (_, key, label) in LABEL_DIMENSIONS.items()},
}


def fact_rows_per_member(fact: DataFrame) -> DataFrame:
    """``(table_name, member_key, fact_row_count)`` from one pass over the fact."""
    keys = [F.struct(F.lit(name).alias("table_name"), F.col(key).alias("member_key")) for name, (key, _) in MEMBERS.items()]
    # Rows with the same members are counted together before each member gets its share.
    alike = fact.groupBy(*[key for key, _ in MEMBERS.values()]).agg(F.count("*").alias("n"))
    return alike.select(F.explode(F.array(*keys)).alias("m"), "n").groupBy("m.table_name", "m.member_key").agg(F.sum("n").alias("fact_row_count"))


def _same(label: str) -> Column:
    """What equal labels have in common."""
    folded = F.lower(label)
    return F.when(folded.isin(*NO_EVENT_LABELS), NO_EVENT_LABELS[0]).otherwise(folded) if label == "sale_event_name" else folded


def merged_members(dim: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Every member of ``dim`` with its labels in their common spelling, the ``survivor`` key that it is
    merged under and the number of ``merged_members``. ``rows`` has the fact rows of each key."""
    key, labels = MEMBERS[name]
    counted = dim.join(rows.withColumnRenamed("member_key", key), key, "left")
    for label in labels:
        # A label's spellings are few, however many members have it.
        spellings = counted.groupBy(_same(label).alias("same"), label).agg(F.coalesce(F.sum("fact_row_count"), F.lit(0)).alias("n"))
        spelling = spellings.groupBy("same").agg(F.min(F.struct(-F.col("n"), F.col(label).alias("as"))).alias("best"))
        counted = counted.withColumn("same", _same(label)).join(spelling, "same").withColumn(label, F.col("best.as")).drop("same", "best")
    alike = Window.partitionBy(*labels)
    return counted.withColumns({"survivor": F.min(key).over(alike), "merged_members": F.count("*").over(alike)})


def _survivors(dim: DataFrame, members: DataFrame, name: str, run_ts: dt.datetime) -> DataFrame:
    """The merged dimension; a product whose dates widened is stamped as updated."""
    key, labels = MEMBERS[name]
    columns = [F.min("created_at").alias("created_at")]
    if name == "dim_product":
        first, last = F.min("first_seen_date"), F.max("last_seen_date")
        changed = F.max("merged_members") > 1
        columns += [first.alias("first_seen_date"), last.alias("last_seen_date"),
                    F.when(changed, timestamp_literal(run_ts)).otherwise(F.max("updated_at")).alias("updated_at")]
    merged = members.groupBy(F.col("survivor").alias(key), *labels).agg(*columns)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in DIMENSION_SCHEMAS[name].fields])


def merge_duplicate_members(warehouse: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Merge the members of the published dimensions and rewrite the published fact.

    Dimensions and fact are published together or not at all. Returns one row per remaining member
    with ``merged_members``, its seen dates (products only) and the fact rows that point to it.
    Running again merges nothing.
    """
    spark, version = warehouse.spark, version_of(run_ts)
    dims, fact = warehouse.tables(DIMENSION_NAMES), warehouse.table(FACT_TABLE)
    counts = spark.read.parquet(warehouse.write(fact_rows_per_member(fact), "member_counts", version))
    written, reports, moved = {}, [], fact
    for name, (key, labels) in MEMBERS.items():
        rows = counts.filter(F.col("table_name") == name).drop("table_name")
        members = spark.read.parquet(warehouse.write(merged_members(dims[name], rows, name), f"{name}_merges", version))
        written[name] = warehouse.write(_survivors(dims[name], members, name, run_ts), name, version)
        stored = spark.read.parquet(written[name])
        new_key = members.select(key, "survivor")
        if name == "dim_product":
            new_key = new_key.join(stored.select(F.col(key).alias("survivor"), "first_seen_date"), "survivor")
        moved = lookup(moved, new_key, [key]).withColumn(key, F.col("survivor")).drop("survivor")
        product = name == "dim_product"
        reports.append(
            members.groupBy(*labels, "survivor").agg(
                F.max("merged_members").alias("merged_members"),
                (F.min("first_seen_date") if product else F.lit(None).cast("date")).alias("first_seen_date"),
                (F.max("last_seen_date") if product else F.lit(None).cast("date")).alias("last_seen_date"),
            ).select(
                F.lit(name).alias("table_name"),
                (F.col("product_category") if product else F.lit(None).cast("string")).alias("product_category"),
                F.col(labels[-1]).alias("member_name"),
                F.col("survivor").alias("member_key"),
                "merged_members",
                "first_seen_date",
                "last_seen_date",
            )
        )
    aged = moved.withColumn("product_age_month", month_diff("first_seen_date", "date_key")).select(*fact.columns)
    written[FACT_TABLE] = warehouse.write(aged, FACT_TABLE, version, ("snapshot_year",))
    warehouse.commit(written, run_ts)
    now = fact_rows_per_member(warehouse.table(FACT_TABLE))
    members = reduce(DataFrame.unionByName, reports)
    return members.join(now, ["table_name", "member_key"], "left").select(
        "table_name", "product_category", "member_name", "member_key", "merged_members", "first_seen_date", "last_seen_date",
        F.coalesce("fact_row_count", F.lit(0)).cast("bigint").alias("fact_row_count"),
    )
