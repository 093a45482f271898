"""Model counts and price quantiles over the past twelve months from monthly sketches.

A summary holds one row per category and month: the exact row count, a HyperLogLog sketch of the
model names and a KLL sketch of the prices. Sketches of different months or batches merge, so
new observations are summarised alone, and any span of months is answered from the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accuracy: distinct counts within about 1%, ranks of prices within about 0.3%.
DISTINCT_BITS, QUANTILE_K = 14, 1000
KEYS = ("product_category", "month_start")


def monthly_summary(snap: DataFrame) -> DataFrame:
    """One mergeable summary per category and month of the dated snapshots."""
    price = F.col("current_price_usd").cast("double")
    return snap.filter("snapshot_date is not null").groupBy("product_category", F.trunc("snapshot_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.count(price).alias("price_count"),
        F.hll_sketch_agg("model_name", DISTINCT_BITS).alias("models"),
        F.kll_sketch_agg_double(price, QUANTILE_K).alias("prices"),
    )


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries of equal category and month as one."""
    return summaries.groupBy(*KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("price_count").alias("price_count"),
        F.hll_union_agg("models").alias("models"),
        F.kll_merge_agg_double("prices", QUANTILE_K).alias("prices"),
    )


def trailing_year_prices(summaries: DataFrame) -> DataFrame:
    """Per category and month, model count and price spread of that month and the eleven before."""
    spread = summaries.withColumn("own", F.col("month_start")).withColumn(
        "month_start", F.explode(F.expr("sequence(own, add_months(own, 11), interval 1 month)"))
    )
    year = merged_summaries(spread.drop("own"))
    present = summaries.select(F.col("product_category").alias("_category"), F.col("month_start").alias("_month"))
    known = F.col("product_category").eqNullSafe(F.col("_category")) & (F.col("month_start") == F.col("_month"))

    def quantile(q: float):
        return F.when(F.col("price_count") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(q)))

    return year.join(present, known, "left_semi").select(
        *KEYS,
        "row_count",
        F.hll_sketch_estimate("models").alias("model_count"),
        quantile(0.5).alias("median_price_usd"),
        quantile(0.9).alias("p90_price_usd"),
    )
