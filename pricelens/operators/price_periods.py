"""Price history as periods of validity.

An offer (category, model, platform and condition) shows one or more prices on each day on
which it is observed. A period is an unbroken run of observed days that all show one price. It lasts
until the day before the offer is next observed without that price; days between observations
are covered too. Everything works on the prices of a day, not on single rows, so repeated and
very frequent observations fold together before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators import duckdb_sql as q

OFFER = ("product_category", "model_name", "platform", "condition")


def daily_prices(snap: DataFrame) -> DataFrame:
    """``row_count`` of every price that an offer shows on a day."""
    seen = snap.dropna(subset=["snapshot_date", "current_price_usd", *OFFER])
    return seen.groupBy(*OFFER, "snapshot_date", "current_price_usd").agg(F.count("*").alias("row_count"))


def added_days(days: DataFrame, more: DataFrame) -> DataFrame:
    """Daily prices of both tables together."""
    return days.unionByName(more).groupBy(*OFFER, "snapshot_date", "current_price_usd").agg(F.sum("row_count").alias("row_count"))


def price_periods(days: DataFrame) -> DataFrame:
    """Periods of validity of every offer and price from its daily prices."""
    by_day = Window.partitionBy(*OFFER).orderBy("snapshot_date")
    at_price = Window.partitionBy(*OFFER, "current_price_usd").orderBy("snapshot_date")
    # An offer may show any number of prices, but only one row per day is ordered here: no window outgrows the calendar.
    observed = days.select(*OFFER, "snapshot_date").distinct().select(
        "*", F.row_number().over(by_day).alias("day"), F.lead("snapshot_date").over(by_day).alias("next_date")
    )
    # Days count on while the price stays, so a run is where day number and place at the price keep their distance.
    numbered = days.join(observed, [*OFFER, "snapshot_date"]).withColumn("run", F.col("day") - F.row_number().over(at_price))
    return (
        numbered.groupBy(*OFFER, "current_price_usd", "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max(F.struct("snapshot_date", "next_date")).alias("last"),
            F.count("*").alias("observed_days"),
            F.sum("row_count").alias("row_count"),
        )
        .select(*OFFER, "current_price_usd", "valid_from", F.date_sub("last.next_date", 1).alias("valid_to"), "observed_days", "row_count")
    )


# Reference SQL (DuckDB): a day belongs to the run of the last day that began one.
_BOTH = q.SNAP_SELECT_SQL + " UNION ALL " + q.SNAP_SELECT_SQL.replace("FROM price_observations", "FROM price_observations_late")
PRICE_HISTORY_SQL = f"""
WITH seen AS (
    SELECT product_category, model_name, platform, "condition", current_price_usd, snapshot_date, count(*) AS n
    FROM ({_BOTH})
    WHERE snapshot_date IS NOT NULL AND current_price_usd IS NOT NULL AND product_category IS NOT NULL
      AND model_name IS NOT NULL AND platform IS NOT NULL AND "condition" IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT *, lag(snapshot_date) OVER o AS previous_day, lead(snapshot_date) OVER o AS next_day
    FROM (SELECT DISTINCT product_category, model_name, platform, "condition", snapshot_date FROM seen)
    WINDOW o AS (PARTITION BY product_category, model_name, platform, "condition" ORDER BY snapshot_date)
),
begun AS (
    SELECT *, CASE WHEN lag(snapshot_date) OVER p IS NOT DISTINCT FROM previous_day AND previous_day IS NOT NULL
                   THEN 0 ELSE 1 END AS begins
    FROM seen JOIN days USING (product_category, model_name, platform, "condition", snapshot_date)
    WINDOW p AS (PARTITION BY product_category, model_name, platform, "condition", current_price_usd ORDER BY snapshot_date)
),
runs AS (
    SELECT *, sum(begins) OVER (PARTITION BY product_category, model_name, platform, "condition", current_price_usd
                                ORDER BY snapshot_date) AS run
    FROM begun
)
SELECT product_category, model_name, platform, "condition", current_price_usd, min(snapshot_date) AS valid_from,
       CAST(arg_max(coalesce(next_day, DATE '9999-01-02') - 1, snapshot_date) AS DATE) AS valid_to_or_last,
       count(*) AS observed_days, CAST(sum(n) AS BIGINT) AS row_count
FROM runs
GROUP BY product_category, model_name, platform, "condition", current_price_usd, run
"""
PRICE_HISTORY_SQL = (
    "SELECT product_category, model_name, platform, \"condition\", current_price_usd, valid_from, "
    "nullif(valid_to_or_last, DATE '9999-01-01') AS valid_to, observed_days, row_count "
    f"FROM ({PRICE_HISTORY_SQL})"
)
