"""Product lifecycle: how prices and discounts move as a product ages.

Age counts calendar-month boundaries from the product's first sighting in the
data (not its launch), so 31 January to 1 February is one month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricelens.functions.dates import month_diff
from pricelens.functions.joins import lookup
from pricelens.functions.rounding import mean_rounded, ratio_rounded, round_half_away, share_rounded
from pricelens.operators import duckdb_sql as q
from pricelens.operators.fact import STAR_CTE
from pricelens.schema import MEAN6

# Product age buckets of the lifecycle rollup: (label, last month included).
AGE_BUCKETS = (
    ("01. 0-6 Months", 6),
    ("02. 7-12 Months", 12),
    ("03. 13-24 Months", 24),
    ("04. 25-36 Months", 36),
)
OLDEST_BUCKET = "05. 37+ Months"

LIFECYCLE_KEYS = (
    "snapshot_date",
    "product_category",
    "model_name",
    "platform",
    "condition",
    "sale_event",
    "stock_status",
)


def age_bucket(age) -> F.Column:
    """Lifecycle bucket label of a non-negative age in months."""
    expr = F.lit(OLDEST_BUCKET)
    for label, upper in reversed(AGE_BUCKETS):
        expr = F.when(age <= upper, F.lit(label)).otherwise(expr)
    return expr


def lifecycle_groups(snap: DataFrame) -> DataFrame:
    """Discount totals per day, product, platform, condition, event and stock
    status, over rows with a valid date, a product and a discount.

    Sums and counts (not means) are kept so that groups from separate batches
    can be added up exactly before the mean is taken.
    """
    rows = snap.filter(
        F.col("snapshot_date").isNotNull()
        & F.col("product_category").isNotNull()
        & F.col("model_name").isNotNull()
        & F.col("discount_pct").isNotNull()
    )
    return rows.groupBy(*LIFECYCLE_KEYS).agg(
        F.sum("discount_pct").alias("discount_sum"),
        F.count(F.lit(1)).alias("source_row_count"),
    )


def lifecycle_from_groups(
    groups: DataFrame, products: DataFrame, ordered: bool = True
) -> DataFrame:
    """Lifecycle rows from :func:`lifecycle_groups`: product key and first-seen
    date attached, age in months (rows before first sighting drop), bucket and
    the exact mean discount rounded to six places.

    The rollup has about one row per snapshot-day and label combination, so
    sorting it is a full shuffle of a large result; pass ``ordered=False`` when
    writing it to a table rather than reading it in order."""
    p = products.select("product_key", "product_category", "model_name", "first_seen_date")
    joined = lookup(groups, p, ["product_category", "model_name"])
    aged = joined.withColumn("product_age_month", month_diff("first_seen_date", "snapshot_date"))
    rows = (
        aged.filter(F.col("product_age_month") >= 0)
        .select(
            "snapshot_date",
            "product_key",
            "product_category",
            "model_name",
            F.col("platform").alias("platform_name"),
            F.col("condition").alias("condition_name"),
            F.col("sale_event").alias("sale_event_name"),
            F.col("stock_status").alias("stock_status_name"),
            "first_seen_date",
            "product_age_month",
            age_bucket(F.col("product_age_month")).alias("product_age_bucket"),
            F.try_divide(F.col("discount_sum"), F.col("source_row_count"))
            .cast(MEAN6)
            .alias("daily_discount_pct"),
            "source_row_count",
        )
    )
    return rows.orderBy("product_category", "model_name", "product_age_month") if ordered else rows


def product_lifecycle(snap: DataFrame, products: DataFrame, ordered: bool = True) -> DataFrame:
    """Daily lifecycle rollup: one row per (day, product, platform, condition,
    event, stock status) with age, age bucket, mean discount (six places) and
    the number of snapshots behind it. A NULL platform, condition or status
    forms a group of its own.

    Snapshots are aggregated before the product lookup, so the lookup joins
    one row per group rather than one per snapshot.
    """
    return lifecycle_from_groups(lifecycle_groups(snap), products, ordered)


PRODUCT_LIFECYCLE_SQL = f"""{q.SNAP_CTE},
seen AS (
    SELECT product_category, model_name, min(snapshot_date) AS first_seen_date
    FROM snap
    WHERE product_category IS NOT NULL AND model_name IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
),
g AS (
    SELECT s.snapshot_date, s.product_category, s.model_name,
           s.platform AS platform_name, s."condition" AS condition_name,
           s.sale_event AS sale_event_name, s.stock_status AS stock_status_name,
           seen.first_seen_date,
           {q.month_diff('seen.first_seen_date', 's.snapshot_date')} AS product_age_month,
           {q.mean('s.discount_pct', 4, 6, 18)} AS daily_discount_pct,
           count(*) AS source_row_count
    FROM snap s JOIN seen USING (product_category, model_name)
    WHERE s.snapshot_date IS NOT NULL AND s.discount_pct IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, product_category, model_name, platform_name, condition_name,
       sale_event_name, stock_status_name, first_seen_date, product_age_month,
       CASE WHEN product_age_month <= 6 THEN '01. 0-6 Months'
            WHEN product_age_month <= 12 THEN '02. 7-12 Months'
            WHEN product_age_month <= 24 THEN '03. 13-24 Months'
            WHEN product_age_month <= 36 THEN '04. 25-36 Months'
            ELSE '05. 37+ Months' END AS product_age_bucket,
       daily_discount_pct, source_row_count
FROM g WHERE product_age_month >= 0
"""


def time_to_markdown(snap: DataFrame, threshold: int = 20) -> DataFrame:
    """Per product: first sighting, the first day whose daily mean discount (over
    all platforms and conditions, rounded to two places) reached ``threshold``
    percent, and the days and months between them.

    First sighting counts every valid date, including days without a discount.
    """
    daily = snap.groupBy("product_category", "model_name", "snapshot_date").agg(
        mean_rounded("discount_pct").alias("daily_discount_pct")
    )
    per_product = daily.groupBy("product_category", "model_name").agg(
        F.min("snapshot_date").alias("first_seen_date"),
        F.min(
            F.when(F.col("daily_discount_pct") >= F.lit(threshold), F.col("snapshot_date"))
        ).alias("first_markdown_date"),
    )
    reached = F.col("first_markdown_date").isNotNull()
    return per_product.select(
        "product_category",
        "model_name",
        "first_seen_date",
        "first_markdown_date",
        F.datediff("first_markdown_date", "first_seen_date").alias("days_to_markdown"),
        month_diff("first_seen_date", "first_markdown_date").alias("months_to_markdown"),
        F.when(reached, F.lit(f"Reached {threshold}%"))
        .otherwise(F.lit(f"Never reached {threshold}% Discount"))
        .alias("markdown_status"),
    ).orderBy(
        F.col("months_to_markdown").asc_nulls_first(),
        F.col("product_category").asc_nulls_first(),
        F.col("model_name").asc_nulls_first(),
    )


TIME_TO_MARKDOWN_SQL = f"""{q.SNAP_CTE},
daily AS (
    SELECT product_category, model_name, snapshot_date, {q.mean('discount_pct', 4)} AS d
    FROM snap GROUP BY ALL
),
p AS (
    SELECT product_category, model_name, min(snapshot_date) AS first_seen_date,
           min(CASE WHEN d >= 20 THEN snapshot_date END) AS first_markdown_date
    FROM daily GROUP BY ALL
)
SELECT product_category, model_name, first_seen_date, first_markdown_date,
       CAST(first_markdown_date - first_seen_date AS INTEGER) AS days_to_markdown,
       {q.month_diff('first_seen_date', 'first_markdown_date')} AS months_to_markdown,
       CASE WHEN first_markdown_date IS NOT NULL THEN 'Reached 20%'
            ELSE 'Never reached 20% Discount' END AS markdown_status
FROM p
"""


def _months_histogram(markdown: DataFrame) -> DataFrame:
    """Products per value of ``months_to_markdown`` (NULL for never reached).

    Months are small integers, so this holds a few dozen rows however many
    products there are, and everything below runs on it.
    """
    return markdown.groupBy("months_to_markdown").agg(F.count(F.lit(1)).alias("products"))


def _median_parts(hist: DataFrame) -> DataFrame:
    """Histogram rows with the cumulative rank range of each months value among
    reached products (the never-reached row, NULL months, is ranked apart)."""
    side = Window.partitionBy(F.col("months_to_markdown").isNull())
    ordered = side.orderBy("months_to_markdown").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hist.withColumn("_upto", F.sum("products").over(ordered))
        .withColumn("_from", F.col("_upto") - F.col("products") + 1)
        .withColumn("_n", F.sum("products").over(side))
    )


def _median_value():
    """Aggregate over :func:`_median_parts` giving the exact median months: the mean
    of the values at ranks floor((n+1)/2) and floor(n/2)+1."""
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    months = F.col("months_to_markdown")

    def value_at(rank):
        return F.max(
            F.when(
                months.isNotNull() & (F.col("_from") <= rank) & (rank <= F.col("_upto")), months
            )
        )

    return ((value_at(lo_rank) + value_at(hi_rank)) / F.lit(2.0)).cast("double")


def _reached_count():
    return F.coalesce(
        F.sum(F.when(F.col("months_to_markdown").isNotNull(), F.col("products"))), F.lit(0)
    ).cast("bigint")


def median_time_to_markdown(markdown: DataFrame) -> DataFrame:
    """Exact median of the months to markdown among products that reached it (the
    mean of the two middle values when their number is even)."""
    parts = _median_parts(_months_histogram(markdown))
    return parts.agg(
        _reached_count().alias("reached_products"), _median_value().alias("median_months")
    )


def approx_median_time_to_markdown(markdown: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median months to markdown by Spark's percentile sketch: one of the observed
    values, of rank within about ``1/accuracy`` of the middle."""
    reached = markdown.filter(F.col("months_to_markdown").isNotNull())
    return reached.agg(
        F.count(F.lit(1)).alias("reached_products"),
        F.percentile_approx("months_to_markdown", 0.5, accuracy).cast("double").alias("median_months"),
    )


MEDIAN_TIME_TO_MARKDOWN_SQL = f"""WITH m AS ({TIME_TO_MARKDOWN_SQL})
SELECT count(months_to_markdown) AS reached_products,
       CAST(median(months_to_markdown) AS DOUBLE) AS median_months
FROM m WHERE markdown_status = 'Reached 20%'
"""


def markdown_summary(markdown: DataFrame) -> DataFrame:
    """One row: products, products that reached the markdown, their share, the
    exact median months and the share that reached it in the first month."""
    parts = _median_parts(_months_histogram(markdown))
    totals = parts.agg(
        F.coalesce(F.sum("products"), F.lit(0)).cast("bigint").alias("products"),
        _reached_count().alias("reached_products"),
        _median_value().alias("median_months"),
        F.coalesce(
            F.sum(F.when(F.col("months_to_markdown") == 0, F.col("products"))), F.lit(0)
        ).alias("_first_month"),
    )
    return totals.select(
        "products",
        "reached_products",
        share_rounded("reached_products", "products").alias("reached_share_pct"),
        "median_months",
        share_rounded("_first_month", "reached_products").alias("first_month_share_pct"),
    )


MARKDOWN_SUMMARY_SQL = f"""WITH m AS ({TIME_TO_MARKDOWN_SQL}),
c AS (
    SELECT count(*) AS products, count(first_markdown_date) AS reached_products,
           count_if(months_to_markdown = 0) AS first_month,
           CAST(median(months_to_markdown) AS DOUBLE) AS median_months
    FROM m
)
SELECT products, reached_products, {q.share('reached_products', 'products')} AS reached_share_pct,
       median_months, {q.share('first_month', 'reached_products')} AS first_month_share_pct
FROM c
"""


def discount_by_age_bucket(lifecycle: DataFrame) -> DataFrame:
    """Mean daily discount per age bucket (unweighted over lifecycle rows) and its
    increase over the lowest bucket present, in points and as a multiple."""
    per_bucket = lifecycle.groupBy("product_age_bucket").agg(
        mean_rounded("daily_discount_pct").alias("avg_daily_discount_pct")
    )
    # At most five rows reach this window.
    first = F.first("avg_daily_discount_pct").over(
        Window.orderBy("product_age_bucket").rowsBetween(Window.unboundedPreceding, 0)
    )
    change = round_half_away(F.col("avg_daily_discount_pct") - first)
    return per_bucket.select(
        "product_age_bucket",
        "avg_daily_discount_pct",
        change.alias("change_from_first_pp"),
        ratio_rounded(change, first).alias("change_multiple"),
    ).orderBy("product_age_bucket")


DISCOUNT_BY_AGE_BUCKET_SQL = f"""WITH l AS ({PRODUCT_LIFECYCLE_SQL}),
b AS (
    SELECT product_age_bucket, {q.mean('daily_discount_pct', 6)} AS a
    FROM l GROUP BY product_age_bucket
),
f AS (SELECT *, first_value(a) OVER (ORDER BY product_age_bucket) AS fa FROM b)
SELECT product_age_bucket, a AS avg_daily_discount_pct,
       CAST(a - fa AS DECIMAL(10,2)) AS change_from_first_pp,
       {q.ratio('a - fa', 'fa', 2, 2)} AS change_multiple
FROM f
"""


def age_band(age, edges: tuple[int, ...] = (12, 24, 36)):
    """Band label of an age in months: ``'0-12'``, ``'13-24'``, ``'25-36'``, ``'37+'``
    for the default edges (ages at or below the first edge fall in the first band)."""
    labels = []
    lower = 0
    for e in edges:
        labels.append((f"{lower}-{e}", e))
        lower = e + 1
    expr = F.lit(f"{lower}+")
    for label, upper in reversed(labels):
        expr = F.when(age <= upper, F.lit(label)).otherwise(expr)
    return expr


def _band_order(age, edges):
    expr = F.lit(len(edges))
    for i, upper in reversed(list(enumerate(edges))):
        expr = F.when(age <= upper, F.lit(i)).otherwise(expr)
    return expr


def price_by_age_band(star: DataFrame, edges: tuple[int, ...] = (12, 24, 36)) -> DataFrame:
    """Mean observed price per age band and its percent change from the youngest
    band present (from the rounded means)."""
    age = F.col("product_age_month")
    per_band = star.groupBy(
        _band_order(age, edges).alias("_order"), age_band(age, edges).alias("age_band")
    ).agg(F.count(F.lit(1)).alias("row_count"), mean_rounded("current_price_usd").alias("avg_price_usd"))
    # One row per band reaches this window.
    first = F.first("avg_price_usd").over(
        Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_band.select(
        "age_band",
        "row_count",
        "avg_price_usd",
        ratio_rounded(F.col("avg_price_usd") - first, first, factor=100).alias(
            "pct_change_from_first"
        ),
        "_order",
    ).orderBy("_order").drop("_order")


def lifecycle_price_index(star: DataFrame) -> DataFrame:
    """Per (category, age month): 100 × Σ current price ÷ Σ launch price over
    snapshots that have both; launch price is the base."""
    both = star.filter(F.col("current_price_usd").isNotNull() & F.col("launch_price_usd").isNotNull())
    return (
        both.groupBy("product_category", "product_age_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            ratio_rounded(F.sum("current_price_usd"), F.sum("launch_price_usd"), factor=100).alias(
                "price_index"
            ),
        )
        .orderBy("product_category", "product_age_month")
    )


def lifecycle_price_index_age0(star: DataFrame) -> DataFrame:
    """Per (category, age month): 100 × Σ current price ÷ Σ base price, where a
    snapshot's base is its product's mean price at age 0 (rounded to cents).

    The launch-price index measures erosion from the list price; this one
    measures it from what the product actually sold for in its first month, so
    launch discounts do not count as erosion. Snapshots with a price count when
    their product was priced at age 0; ``products`` is how many products
    contribute at that age.

    Sums and counts are first folded per (product, age) with a map-side
    combine, so a hot product costs no more than any other; the base is read
    by a window over each product's few aggregated rows, with no join.
    """
    product = ["product_category", "model_name"]
    per_product_age = (
        star.filter(F.col("current_price_usd").isNotNull())
        .groupBy(*product, "product_age_month")
        .agg(F.sum("current_price_usd").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    age0_mean = F.when(
        F.col("product_age_month") == 0, F.try_divide(F.col("_sum"), F.col("_n")).cast(DecimalType(10, 2))
    )
    based = per_product_age.withColumn(
        "_base", F.max(age0_mean).over(Window.partitionBy(*product))
    ).filter(F.col("_base").isNotNull())
    return (
        based.groupBy("product_category", "product_age_month")
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("products"),
            ratio_rounded(
                F.sum("_sum").cast(DecimalType(20, 2)),
                F.sum(F.col("_base") * F.col("_n")).cast(DecimalType(20, 2)),
                factor=100,
            ).alias("price_index"),
        )
        .orderBy("product_category", "product_age_month")
    )


def _monthly_discount(star: DataFrame) -> DataFrame:
    return star.groupBy("product_category", "product_age_month").agg(
        F.sum("discount_pct").alias("_dsum"), F.count("discount_pct").alias("_dcount")
    )


def _rolling_columns(monthly: DataFrame, months: int) -> DataFrame:
    """Monthly means (six places) and the unweighted mean of those at ages
    ``age - months + 1`` to ``age`` that exist; missing ages are skipped."""
    mean6 = F.try_divide(F.col("_dsum"), F.col("_dcount")).cast(MEAN6)
    frame = (
        Window.partitionBy("product_category")
        .orderBy("product_age_month")
        .rangeBetween(-(months - 1), 0)
    )
    with_mean = monthly.withColumn("_m6", mean6)
    return with_mean.withColumn(
        "rolling_discount_pct",
        F.when(
            F.col("_m6").isNotNull(),
            F.try_divide(F.sum("_m6").over(frame), F.count("_m6").over(frame)).cast("decimal(10,2)"),
        ),
    ).withColumn(
        "monthly_discount_pct",
        F.try_divide(F.col("_dsum"), F.col("_dcount")).cast("decimal(10,2)"),
    )


def rolling_discount(star: DataFrame, months: int = 3) -> DataFrame:
    """Per category and age month: the month's mean discount and the unweighted
    mean of the monthly means over the last ``months`` ages that have data."""
    rolled = _rolling_columns(_monthly_discount(star), months)
    return (
        rolled.filter(F.col("_dcount") > 0)
        .select("product_category", "product_age_month", "monthly_discount_pct", "rolling_discount_pct")
        .orderBy("product_category", "product_age_month")
    )


def price_erosion_gap(index: DataFrame, age_month: int = 36) -> DataFrame:
    """At one age, each category's price-index distance from the best-retaining
    category (0.00 for the best)."""
    at_age = index.filter(
        (F.col("product_age_month") == age_month) & F.col("price_index").isNotNull()
    )
    # One row per category reaches this window.
    best = F.max("price_index").over(Window.partitionBy())
    return at_age.select(
        "product_category",
        "price_index",
        best.alias("best_price_index"),
        round_half_away(best - F.col("price_index")).alias("gap_points"),
    ).orderBy(F.col("gap_points"), F.col("product_category"))


def category_retention_at_age(star: DataFrame, age_month: int = 36, months: int = 3) -> DataFrame:
    """Per category at one age: price index, rolling discount and the index gap
    to the best-retaining category, all from one aggregate of the star rows."""
    both = F.col("current_price_usd").isNotNull() & F.col("launch_price_usd").isNotNull()
    monthly = star.groupBy("product_category", "product_age_month").agg(
        F.sum("discount_pct").alias("_dsum"),
        F.count("discount_pct").alias("_dcount"),
        F.sum(F.when(both, F.col("current_price_usd"))).alias("_cur"),
        F.sum(F.when(both, F.col("launch_price_usd"))).alias("_launch"),
    )
    rolled = _rolling_columns(monthly, months).withColumn(
        "price_index", ratio_rounded(F.col("_cur"), F.col("_launch"), factor=100)
    )
    at_age = rolled.filter(
        (F.col("product_age_month") == age_month) & F.col("price_index").isNotNull()
    )
    best = F.max("price_index").over(Window.partitionBy())
    return at_age.select(
        "product_category",
        "price_index",
        "rolling_discount_pct",
        round_half_away(best - F.col("price_index")).alias("gap_points"),
    ).orderBy("gap_points", "product_category")


def _star_sql(body: str) -> str:
    return f"{STAR_CTE}{body}"


PRICE_BY_AGE_BAND_SQL = _star_sql(f""",
b AS (
    SELECT CASE WHEN product_age_month <= 12 THEN 0 WHEN product_age_month <= 24 THEN 1
                WHEN product_age_month <= 36 THEN 2 ELSE 3 END AS o,
           count(*) AS row_count, {q.mean('current_price_usd', 2)} AS p
    FROM star GROUP BY 1
),
f AS (SELECT *, first_value(p) OVER (ORDER BY o) AS fp FROM b)
SELECT CASE o WHEN 0 THEN '0-12' WHEN 1 THEN '13-24' WHEN 2 THEN '25-36' ELSE '37+' END AS age_band,
       row_count, p AS avg_price_usd, {q.ratio('p - fp', 'fp', 2, 2, factor=100)} AS pct_change_from_first
FROM f
""")

LIFECYCLE_PRICE_INDEX_SQL = _star_sql(f"""
SELECT product_category, product_age_month, count(*) AS row_count,
       {q.ratio('sum(current_price_usd)', 'sum(launch_price_usd)', 2, 2, factor=100)} AS price_index
FROM star
WHERE current_price_usd IS NOT NULL AND launch_price_usd IS NOT NULL
GROUP BY product_category, product_age_month
""")

LIFECYCLE_PRICE_INDEX_AGE0_SQL = _star_sql(f""",
per_product_age AS (
    SELECT product_category, model_name, product_age_month,
           sum(current_price_usd) AS s, count(*) AS n
    FROM star WHERE current_price_usd IS NOT NULL
    GROUP BY product_category, model_name, product_age_month
),
base AS (
    SELECT product_category, model_name, {q.mean('current_price_usd', 2)} AS base_price
    FROM star WHERE current_price_usd IS NOT NULL AND product_age_month = 0
    GROUP BY product_category, model_name
)
SELECT p.product_category, p.product_age_month, sum(p.n) AS row_count, count(*) AS products,
       {q.ratio('sum(p.s)', 'sum(b.base_price * p.n)', 2, 2, factor=100)} AS price_index
FROM per_product_age p
JOIN base b ON p.product_category = b.product_category AND p.model_name = b.model_name
GROUP BY p.product_category, p.product_age_month
""")

_MONTHLY6 = q.round_div(f"sum({q.as_units('discount_pct', 2)}) * 10000", "count(discount_pct)")

ROLLING_DISCOUNT_SQL = _star_sql(f""",
m AS (
    SELECT product_category, product_age_month,
           {q.mean('discount_pct', 2)} AS monthly_discount_pct,
           CAST({_MONTHLY6} AS HUGEINT) AS mean_units
    FROM star GROUP BY product_category, product_age_month
    HAVING count(discount_pct) > 0
)
SELECT a.product_category, a.product_age_month, a.monthly_discount_pct,
       {q.scaled(q.round_div('sum(b.mean_units)', 'count(b.mean_units) * 10000'), 2)} AS rolling_discount_pct
FROM m a JOIN m b
  ON a.product_category = b.product_category
 AND b.product_age_month BETWEEN a.product_age_month - 2 AND a.product_age_month
GROUP BY a.product_category, a.product_age_month, a.monthly_discount_pct
""")

PRICE_EROSION_GAP_SQL = f"""WITH i AS ({LIFECYCLE_PRICE_INDEX_SQL})
SELECT product_category, price_index, max(price_index) OVER () AS best_price_index,
       CAST(max(price_index) OVER () - price_index AS DECIMAL(10,2)) AS gap_points
FROM i WHERE product_age_month = 36 AND price_index IS NOT NULL
"""

CATEGORY_RETENTION_AT_AGE_SQL = f"""WITH i AS ({LIFECYCLE_PRICE_INDEX_SQL}),
r AS ({ROLLING_DISCOUNT_SQL})
SELECT i.product_category, i.price_index, r.rolling_discount_pct,
       CAST(max(i.price_index) OVER () - i.price_index AS DECIMAL(10,2)) AS gap_points
FROM i LEFT JOIN r ON i.product_category = r.product_category
                  AND i.product_age_month = r.product_age_month
WHERE i.product_age_month = 36 AND i.price_index IS NOT NULL
"""
