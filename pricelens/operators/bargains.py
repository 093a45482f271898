"""Real bargains and steep markdowns: event prices against recent lows, marketplaces against
the cheapest one, and the age at which discounts begin to rise faster."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricelens.functions.rounding import ratio_rounded, share_rounded
from pricelens.operators import duckdb_sql as q
from pricelens.schema import NO_EVENT

OFFER = ("product_category", "model_name", "platform", "condition")
_SUM = DecimalType(24, 2)
# A second slope counts as steeper from this difference on, in points per month.
STEEPER = 1e-6


def event_price_vs_recent_low(snap: DataFrame, days: int = 30, no_event: str = NO_EVENT) -> DataFrame:
    """Per category and sale event: how often, and by how much, an event price undercuts the
    lowest ordinary price of the same offer in the ``days`` before it.

    Rows first fold into one per offer, day, event and price, so the window over an
    offer sees its days and not its snapshots.
    """
    rows = snap.select(*OFFER, "snapshot_date", "sale_event", "current_price_usd").dropna()
    priced = rows.groupBy(*OFFER, "snapshot_date", "sale_event", "current_price_usd").count()
    ordinary = F.when(F.col("sale_event") == no_event, F.col("current_price_usd"))
    before = Window.partitionBy(*OFFER).orderBy(F.unix_date("snapshot_date")).rangeBetween(-days, -1)
    compared = priced.withColumn("low", F.min(ordinary).over(before)).filter(F.col("sale_event") != no_event)
    n = F.col("count").cast(DecimalType(12, 0))
    sums = compared.groupBy("product_category", "sale_event").agg(
        F.sum("count").alias("event_row_count"),
        F.coalesce(F.sum(F.when(F.col("low").isNotNull(), F.col("count"))), F.lit(0)).alias("compared_row_count"),
        F.coalesce(F.sum(F.when(F.col("current_price_usd") < F.col("low"), F.col("count"))), F.lit(0)).alias("below_low_count"),
        F.sum(F.col("low") * n).try_cast(_SUM).alias("_low"),
        F.sum(F.when(F.col("low").isNotNull(), F.col("current_price_usd") * n)).try_cast(_SUM).alias("_paid"),
    )
    return sums.select(
        "product_category", "sale_event", "event_row_count", "compared_row_count", "below_low_count",
        share_rounded("below_low_count", "compared_row_count").alias("below_low_pct"),
        ratio_rounded((F.col("_low") - F.col("_paid")).cast(_SUM), F.col("_low"), factor=100).alias("saving_pct"),
    )


EVENT_PRICE_VS_RECENT_LOW_SQL = f"""{q.SNAP_CTE},
r AS (SELECT *, row_number() OVER () AS id FROM snap
      WHERE snapshot_date IS NOT NULL AND current_price_usd IS NOT NULL AND product_category IS NOT NULL
        AND model_name IS NOT NULL AND platform IS NOT NULL AND condition IS NOT NULL),
lows AS (SELECT product_category, model_name, platform, condition, snapshot_date, min(current_price_usd) AS price
         FROM r WHERE sale_event = 'None' GROUP BY ALL),
e AS (SELECT r.id, r.product_category, r.sale_event, r.current_price_usd AS price, min(lows.price) AS low
      FROM r LEFT JOIN lows ON lows.product_category = r.product_category AND lows.model_name = r.model_name
       AND lows.platform = r.platform AND lows.condition = r.condition
       AND lows.snapshot_date BETWEEN r.snapshot_date - 30 AND r.snapshot_date - 1
      WHERE r.sale_event <> 'None' GROUP BY ALL),
g AS (SELECT product_category, sale_event, count(*) AS event_row_count, count(low) AS compared_row_count,
             count(*) FILTER (price < low) AS below_low_count,
             sum(low) AS low, sum(CASE WHEN low IS NOT NULL THEN price END) AS paid
      FROM e GROUP BY ALL)
SELECT product_category, sale_event, event_row_count, compared_row_count, below_low_count,
       {q.share('below_low_count', 'compared_row_count')} AS below_low_pct,
       {q.ratio('low - paid', 'low', 2, 2, 100)} AS saving_pct
FROM g
"""


def cheapest_marketplace(snap: DataFrame) -> DataFrame:
    """Per category, condition and marketplace: on how many days it was the cheapest place to
    buy a product, and how much more it cost than the cheapest over all compared days.

    A price stands from the day it was observed until the next observed day of the same
    offer, or for that day alone if there is none. Days on which only one marketplace has
    a price are not compared; on a tie each of the cheapest counts.

    Rows first fold into one price per offer and day, so what follows grows with offers
    and days, not with snapshots, and no window holds more than the days of one offer or the
    marketplaces of one product on one day.
    """
    rows = snap.select(*OFFER, "snapshot_date", "current_price_usd").dropna()
    observed = rows.groupBy(*OFFER, "snapshot_date").agg(F.min("current_price_usd").alias("price"))
    next_day = F.lead("snapshot_date").over(Window.partitionBy(*OFFER).orderBy("snapshot_date"))
    last = F.coalesce(F.date_sub(next_day, 1), F.col("snapshot_date"))
    daily = observed.withColumn("last", last).select(*OFFER, "price", F.explode(F.sequence("snapshot_date", "last")).alias("day"))
    same_day = Window.partitionBy("product_category", "model_name", "condition", "day")
    compared = daily.select(
        "product_category", "condition", "platform", "price",
        F.min("price").over(same_day).alias("lowest"),
        F.count("*").over(same_day).alias("offers"),
    ).filter("offers > 1")
    sums = compared.groupBy("product_category", "condition", "platform").agg(
        F.count("*").alias("compared_days"),
        F.count_if(F.col("price") == F.col("lowest")).alias("cheapest_days"),
        F.sum("price").try_cast(_SUM).alias("_paid"),
        F.sum("lowest").try_cast(_SUM).alias("_lowest"),
    )
    return sums.select(
        "product_category", "condition", "platform", "compared_days", "cheapest_days",
        share_rounded("cheapest_days", "compared_days").alias("cheapest_pct"),
        ratio_rounded((F.col("_paid") - F.col("_lowest")).cast(_SUM), F.col("_lowest"), factor=100).alias("extra_cost_pct"),
    )


CHEAPEST_MARKETPLACE_SQL = f"""{q.SNAP_CTE},
seen AS (SELECT product_category, model_name, "condition", platform, snapshot_date, min(current_price_usd) AS price
         FROM snap
         WHERE snapshot_date IS NOT NULL AND current_price_usd IS NOT NULL AND product_category IS NOT NULL
           AND model_name IS NOT NULL AND platform IS NOT NULL AND "condition" IS NOT NULL
         GROUP BY ALL),
days AS (SELECT product_category, model_name, "condition", platform,
                CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM seen GROUP BY product_category, model_name, "condition", platform),
priced AS (SELECT days.*, seen.price FROM days ASOF JOIN seen
            ON days.product_category = seen.product_category AND days.model_name = seen.model_name
           AND days."condition" = seen."condition" AND days.platform = seen.platform AND days.day >= seen.snapshot_date),
lows AS (SELECT product_category, model_name, "condition", day, min(price) AS low
         FROM priced GROUP BY ALL HAVING count(*) > 1),
g AS (SELECT product_category, "condition", platform, count(*) AS compared_days,
             count(*) FILTER (price = low) AS cheapest_days, sum(price) AS paid, sum(low) AS low
      FROM priced JOIN lows USING (product_category, model_name, "condition", day)
      GROUP BY ALL)
SELECT product_category, "condition", platform, compared_days, cheapest_days,
       {q.share('cheapest_days', 'compared_days')} AS cheapest_pct,
       {q.ratio('paid - low', 'low', 2, 2, 100)} AS extra_cost_pct
FROM g
"""


def bent_line(age: np.ndarray, rows: np.ndarray, total: np.ndarray) -> tuple[int, float, float] | None:
    """The best line through ``total / rows`` at each ``age`` that bends once, at an inner
    age: where it bends, and its slopes before and after. None if it never gets steeper."""
    order = np.argsort(age)
    age, rows, mean = age[order], rows[order], total[order] / rows[order]
    weight, best = np.sqrt(rows), None
    for bend in age[1:-1]:
        sides = np.column_stack([np.ones(len(age)), age, np.maximum(0, age - bend)])
        fit = np.linalg.lstsq(sides * weight[:, None], mean * weight, rcond=None)[0]
        error = float((rows * (mean - sides @ fit) ** 2).sum())
        if best is None or error < best[0] - 1e-9 * (1 + best[0]):
            best = (error, int(bend), fit[1], fit[1] + fit[2])
    return best[1:] if best and best[3] - best[2] >= STEEPER else None


def markdown_phase_start(star: DataFrame) -> DataFrame:
    """Per category: the product age in months at which discounts begin to rise faster, and
    the rise in points per month before and after; NULL without such an age.

    The fit needs only the count and sum of discounts at each age, which Spark adds up;
    a task then sees one row per age of a category.
    """
    ages = (
        star.filter(F.col("discount_pct").isNotNull())
        .groupBy("product_category", "product_age_month")
        .agg(F.count("*").alias("rows"), F.sum("discount_pct").cast("double").alias("total"))
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        found = bent_line(*(group[c].to_numpy(float) for c in ("product_age_month", "rows", "total")))
        columns = ["phase_start_month", "rise_before", "rise_after"]
        row = dict(zip(columns, found or (None, None, None)))
        return pd.DataFrame([{"product_category": group["product_category"].iloc[0], **row}])

    return ages.groupBy("product_category").applyInPandas(
        fit, "product_category string, phase_start_month int, rise_before double, rise_after double"
    )
