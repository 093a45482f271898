"""Market-level analyses: data profile, rankings, platform comparison and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricelens.functions.rounding import mean_rounded, ratio_rounded, round_half_away, share_rounded
from pricelens.operators import duckdb_sql as q
from pricelens.operators.fact import STAR_CTE


def dataset_profile(snap: DataFrame) -> DataFrame:
    """Row count, first and last valid date, and exact distinct counts of
    categories, model names and platforms (case-sensitive, after trimming)."""
    return snap.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("snapshot_date").alias("begin_date"),
        F.max("snapshot_date").alias("end_date"),
        F.count_distinct("product_category").alias("total_category"),
        F.count_distinct("model_name").alias("total_models"),
        F.count_distinct("platform").alias("total_platforms"),
    )


DATASET_PROFILE_SQL = f"""{q.SNAP_CTE}
SELECT count(*) AS total_rows, min(snapshot_date) AS begin_date, max(snapshot_date) AS end_date,
       count(DISTINCT product_category) AS total_category,
       count(DISTINCT model_name) AS total_models,
       count(DISTINCT platform) AS total_platforms
FROM snap
"""


def approx_dataset_profile(snap: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`dataset_profile` with HyperLogLog++ distinct counts (relative standard
    deviation ``rsd``), which need no shuffle of distinct values on large inputs.
    Row count and date range stay exact."""
    return snap.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("snapshot_date").alias("begin_date"),
        F.max("snapshot_date").alias("end_date"),
        F.approx_count_distinct("product_category", rsd).alias("total_category"),
        F.approx_count_distinct("model_name", rsd).alias("total_models"),
        F.approx_count_distinct("platform", rsd).alias("total_platforms"),
    )


def top_discounted_models(snap: DataFrame, n: int = 10, min_observations: int = 0) -> DataFrame:
    """Products dense-ranked by their rounded mean discount, highest first; ranks up
    to ``n`` are kept with ties, so more than ``n`` rows may return.

    ``min_observations`` restricts the ranking to products with at least that
    many discounted snapshots.
    """
    per_model = (
        snap.filter(F.col("discount_pct").isNotNull())
        .groupBy("product_category", "model_name")
        .agg(mean_rounded("discount_pct").alias("avg_discount_pct"), F.count(F.lit(1)).alias("_n"))
    )
    if min_observations > 0:
        per_model = per_model.filter(F.col("_n") >= min_observations)
    # One row per product reaches the unpartitioned window; Spark keeps only the
    # top ranks of each partition before moving them together.
    ranked = per_model.withColumn(
        "discount_rank", F.dense_rank().over(Window.orderBy(F.col("avg_discount_pct").desc()))
    ).filter(F.col("discount_rank") <= n)
    return ranked.select(
        F.concat_ws(
            "",
            F.coalesce(F.col("product_category"), F.lit("")),
            F.lit(" - "),
            F.coalesce(F.col("model_name"), F.lit("")),
        ).alias("model_label"),
        "product_category",
        "model_name",
        "avg_discount_pct",
        "discount_rank",
    ).orderBy("discount_rank", F.col("model_name").asc_nulls_first())


def _top_discounted_sql(min_observations: int) -> str:
    return f"""{q.SNAP_CTE},
per_model AS (
    SELECT product_category, model_name, {q.mean('discount_pct', 4)} AS avg_discount_pct
    FROM snap WHERE discount_pct IS NOT NULL
    GROUP BY product_category, model_name
    HAVING count(*) >= {min_observations}
),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (ORDER BY avg_discount_pct DESC) AS INTEGER) AS discount_rank
    FROM per_model
)
SELECT coalesce(product_category, '') || ' - ' || coalesce(model_name, '') AS model_label,
       product_category, model_name, avg_discount_pct, discount_rank
FROM ranked WHERE discount_rank <= 10
"""


TOP_DISCOUNTED_MODELS_SQL = _top_discounted_sql(0)
TOP_DISCOUNTED_MODELS_MIN_OBSERVATIONS_SQL = _top_discounted_sql(100)


def platform_comparison(snap: DataFrame, platforms: tuple[str, str] = ("Northmart", "Kartzone")) -> DataFrame:
    """Two marketplaces side by side per (category, condition): mean price, mean
    discount and snapshot count of each. Columns are prefixed ``a_`` and ``b_``
    for the first and second platform; a platform absent from a group has NULL
    means and count 0."""
    a, b = platforms
    on_a = F.col("platform") == F.lit(a)
    on_b = F.col("platform") == F.lit(b)
    return (
        snap.groupBy("product_category", "condition")
        .agg(
            mean_rounded(F.when(on_a, F.col("current_price_usd"))).alias("a_avg_price"),
            mean_rounded(F.when(on_b, F.col("current_price_usd"))).alias("b_avg_price"),
            mean_rounded(F.when(on_a, F.col("discount_pct"))).alias("a_avg_discount_pct"),
            mean_rounded(F.when(on_b, F.col("discount_pct"))).alias("b_avg_discount_pct"),
            F.count_if(on_a).alias("a_count"),
            F.count_if(on_b).alias("b_count"),
        )
        .orderBy(F.col("product_category").asc_nulls_first(), F.col("condition").asc_nulls_first())
    )


PLATFORM_COMPARISON_SQL = f"""{q.SNAP_CTE}
SELECT product_category, "condition",
       {q.mean("CASE WHEN platform = 'Northmart' THEN current_price_usd END", 2)} AS a_avg_price,
       {q.mean("CASE WHEN platform = 'Kartzone' THEN current_price_usd END", 2)} AS b_avg_price,
       {q.mean("CASE WHEN platform = 'Northmart' THEN discount_pct END", 4)} AS a_avg_discount_pct,
       {q.mean("CASE WHEN platform = 'Kartzone' THEN discount_pct END", 4)} AS b_avg_discount_pct,
       count_if(platform = 'Northmart') AS a_count,
       count_if(platform = 'Kartzone') AS b_count
FROM snap
GROUP BY product_category, "condition"
"""


def platform_comparison_all(snap: DataFrame) -> DataFrame:
    """Every marketplace side by side: one row per (category, condition, platform)
    with the platform's mean price, mean discount and snapshot count, the group's
    mean price over all platforms, the platform's percent difference from it (from
    the rounded means) and its price rank in the group (1 = lowest mean price, ties
    share a rank; NULL when the platform has no price). NULL labels form groups of
    their own.

    The map-side combine folds a hot key before the shuffle; the group-wide figures
    come from a window over the aggregated rows, one per platform, not from a
    second pass over the snapshots.
    """
    price = F.col("current_price_usd")
    per_platform = snap.groupBy("product_category", "condition", "platform").agg(
        mean_rounded(price).alias("avg_price"),
        mean_rounded("discount_pct").alias("avg_discount_pct"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.sum(price).alias("_price_sum"),
        F.count(price).alias("_price_count"),
    )
    group = Window.partitionBy("product_category", "condition")
    # Same exact sum and count as a mean over the whole group, rounded once.
    group_sum = F.sum("_price_sum").over(group).cast(DecimalType(20, 2))
    group_avg = F.try_divide(group_sum, F.sum("_price_count").over(group)).cast(DecimalType(10, 2))
    cheapest_first = group.orderBy(F.col("avg_price").asc_nulls_last())
    return (
        per_platform.withColumn("group_avg_price", group_avg)
        .withColumn(
            "price_rank",
            F.when(F.col("avg_price").isNotNull(), F.dense_rank().over(cheapest_first)),
        )
        .select(
            "product_category",
            "condition",
            "platform",
            "avg_price",
            "avg_discount_pct",
            "snapshot_count",
            "group_avg_price",
            ratio_rounded(
                F.col("avg_price") - F.col("group_avg_price"), F.col("group_avg_price"), factor=100
            ).alias("price_vs_group_pct"),
            "price_rank",
        )
        .orderBy(
            F.col("product_category").asc_nulls_first(),
            F.col("condition").asc_nulls_first(),
            F.col("price_rank").asc_nulls_last(),
            F.col("platform").asc_nulls_first(),
        )
    )


PLATFORM_COMPARISON_ALL_SQL = f"""{q.SNAP_CTE},
per_platform AS (
    SELECT product_category, "condition", platform,
           {q.mean('current_price_usd', 2)} AS avg_price,
           {q.mean('discount_pct', 4)} AS avg_discount_pct,
           count(*) AS snapshot_count
    FROM snap
    GROUP BY product_category, "condition", platform
),
per_group AS (
    SELECT product_category, "condition", {q.mean('current_price_usd', 2)} AS group_avg_price
    FROM snap
    GROUP BY product_category, "condition"
)
SELECT p.product_category, p."condition", p.platform, p.avg_price, p.avg_discount_pct,
       p.snapshot_count, g.group_avg_price,
       {q.ratio('p.avg_price - g.group_avg_price', 'g.group_avg_price', 2, 2, factor=100)}
           AS price_vs_group_pct,
       CAST(CASE WHEN p.avg_price IS NOT NULL THEN
           dense_rank() OVER (PARTITION BY p.product_category, p."condition"
                              ORDER BY p.avg_price ASC NULLS LAST) END AS INTEGER) AS price_rank
FROM per_platform p
JOIN per_group g
  ON p.product_category IS NOT DISTINCT FROM g.product_category
 AND p."condition" IS NOT DISTINCT FROM g."condition"
"""


def monthly_price_trend(snap: DataFrame) -> DataFrame:
    """Per (category, month): mean price and discount, the percent price change and
    the discount change in points from the category's previous month with data.

    Changes use the rounded means; the percent is NULL after a zero price.
    """
    monthly = (
        snap.filter(F.col("snapshot_date").isNotNull())
        .withColumn("month_start", F.trunc("snapshot_date", "month"))
        .groupBy("product_category", "month_start")
        .agg(
            mean_rounded("current_price_usd").alias("avg_current_price_usd"),
            mean_rounded("discount_pct").alias("avg_discount_pct"),
        )
    )
    previous = Window.partitionBy("product_category").orderBy("month_start")
    prev_price = F.lag("avg_current_price_usd").over(previous)
    prev_discount = F.lag("avg_discount_pct").over(previous)
    return monthly.select(
        "product_category",
        "month_start",
        "avg_current_price_usd",
        "avg_discount_pct",
        ratio_rounded(F.col("avg_current_price_usd") - prev_price, prev_price, factor=100).alias(
            "price_mom_pct"
        ),
        round_half_away(F.col("avg_discount_pct") - prev_discount).alias("discount_mom_change_pp"),
    ).orderBy(F.col("product_category").asc_nulls_first(), "month_start")


MONTHLY_PRICE_TREND_SQL = f"""{q.SNAP_CTE},
monthly AS (
    SELECT product_category, CAST(date_trunc('month', snapshot_date) AS DATE) AS month_start,
           {q.mean('current_price_usd', 2)} AS p, {q.mean('discount_pct', 4)} AS d
    FROM snap WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
),
lagged AS (
    SELECT *, lag(p) OVER w AS pp, lag(d) OVER w AS pd
    FROM monthly WINDOW w AS (PARTITION BY product_category ORDER BY month_start)
)
SELECT product_category, month_start, p AS avg_current_price_usd, d AS avg_discount_pct,
       {q.ratio('p - pp', 'pp', 2, 2, factor=100)} AS price_mom_pct,
       CAST(d - pd AS DECIMAL(10,2)) AS discount_mom_change_pp
FROM lagged
"""


def market_overview(snap: DataFrame) -> DataFrame:
    """Headline figures: snapshots, products (category with model), mean price,
    mean discount and mean rating."""
    return snap.agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.count_distinct("product_category", "model_name").alias("model_count"),
        mean_rounded("current_price_usd").alias("avg_price_usd"),
        mean_rounded("discount_pct").alias("avg_discount_pct"),
        mean_rounded("rating").alias("avg_rating"),
    )


MARKET_OVERVIEW_SQL = f"""{q.SNAP_CTE}
SELECT count(*) AS snapshot_count,
       (SELECT count(*) FROM (SELECT DISTINCT product_category, model_name FROM snap
                              WHERE product_category IS NOT NULL AND model_name IS NOT NULL))
           AS model_count,
       {q.mean('current_price_usd', 2)} AS avg_price_usd,
       {q.mean('discount_pct', 4)} AS avg_discount_pct,
       {q.mean('rating', 2)} AS avg_rating
FROM snap
"""


def stock_availability(snap: DataFrame) -> DataFrame:
    """Snapshots per stock status (NULL a status of its own) and each status's
    share of all snapshots."""
    counts = snap.groupBy("stock_status").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per distinct status reaches the unpartitioned window.
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", share_rounded(F.col("row_count"), total)).orderBy(
        F.col("row_count").desc(), F.col("stock_status").asc_nulls_first()
    )


STOCK_AVAILABILITY_SQL = f"""{q.SNAP_CTE},
c AS (SELECT stock_status, count(*) AS row_count FROM snap GROUP BY stock_status)
SELECT stock_status, row_count, {q.share('row_count', 'sum(row_count) OVER ()')} AS share_pct FROM c
"""


def top_priced_models(snap: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest rounded mean price; ties at the cut are
    settled by category, then model, in code-point order."""
    per_model = (
        snap.filter(
            F.col("product_category").isNotNull()
            & F.col("model_name").isNotNull()
            & F.col("current_price_usd").isNotNull()
        )
        .groupBy("product_category", "model_name")
        .agg(mean_rounded("current_price_usd").alias("avg_price_usd"))
    )
    order = Window.orderBy(F.col("avg_price_usd").desc(), "product_category", "model_name")
    return (
        per_model.withColumn("price_rank", F.row_number().over(order))
        .filter(F.col("price_rank") <= n)
        .select("price_rank", "product_category", "model_name", "avg_price_usd")
        .orderBy("price_rank")
    )


TOP_PRICED_MODELS_SQL = f"""{q.SNAP_CTE},
per_model AS (
    SELECT product_category, model_name, {q.mean('current_price_usd', 2)} AS avg_price_usd
    FROM snap
    WHERE product_category IS NOT NULL AND model_name IS NOT NULL AND current_price_usd IS NOT NULL
    GROUP BY product_category, model_name
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY avg_price_usd DESC, product_category,
                                   model_name) AS INTEGER) AS price_rank, *
    FROM per_model
)
SELECT price_rank, product_category, model_name, avg_price_usd FROM ranked WHERE price_rank <= 10
"""


def quarterly_seasonality(star: DataFrame) -> DataFrame:
    """Mean price and mean discount (the fact's two-place value) per calendar
    year and quarter of the loaded snapshots."""
    return (
        star.groupBy("year", "quarter_number")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            mean_rounded("current_price_usd").alias("avg_price_usd"),
            mean_rounded("discount_pct").alias("avg_discount_pct"),
        )
        .orderBy("year", "quarter_number")
    )


def _quarterly_sql() -> str:
    return f"""{STAR_CTE}
SELECT year, quarter_number, count(*) AS row_count,
       {q.mean('current_price_usd', 2)} AS avg_price_usd,
       {q.mean('discount_pct', 2)} AS avg_discount_pct
FROM star GROUP BY year, quarter_number
"""


QUARTERLY_SEASONALITY_SQL = _quarterly_sql()
