"""What a load changed: two stored states of the warehouse compared member by member."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.duckdb_sql import SNAP_SELECT_SQL, month_diff
from pricelens.plans.load import FACT_TABLE
from pricelens.schema import LABEL_DIMENSIONS


def _added() -> Column:
    return F.count_if("after") - F.count_if(~F.col("after"))


def _report(name: str, members: DataFrame, rows: DataFrame, key: str, label: str) -> DataFrame:
    """One row per member: ``members`` has the old and the new state, ``rows`` the fact rows by ``key``."""
    product = name == "dim_product"
    date = lambda column: F.col(column) if product else F.lit(None).cast("date")
    return members.join(rows, key, "left").select(
        F.lit(name).alias("table_name"),
        (F.col("product_category") if product else F.lit(None).cast("string")).alias("product_category"),
        F.col(label).alias("member_name"),
        F.when(F.col("known"), "changed").otherwise("added").alias("change"),
        *[date(c).alias(c) for c in ("first_seen_before", "first_seen_after", "last_seen_before", "last_seen_after")],
        F.coalesce("added_fact_rows", F.lit(0)).cast("bigint").alias("added_fact_rows"),
        (F.coalesce("corrected_age_rows", F.lit(0)) if product else F.lit(None)).cast("bigint").alias("corrected_age_rows"),
    )


def warehouse_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Members of the product and label dimensions that are new, were seen on other dates or
    have more fact rows in ``after`` than in ``before``.

    ``corrected_age_rows`` counts the rows of a product that were loaded before and now have
    another age. The age of a product on a day is the same in all its rows, so both facts
    are only counted by product and day, side by side, and never joined row by row.
    """
    facts = before[FACT_TABLE].withColumn("after", F.lit(False)).unionByName(
        after[FACT_TABLE].withColumn("after", F.lit(True))
    )
    age = lambda state: F.min(F.when(state, F.col("product_age_month")))
    days = facts.groupBy("product_key", "date_key").agg(
        _added().alias("added"),
        F.count_if(~F.col("after")).alias("known_rows"),
        age(~F.col("after")).eqNullSafe(age(F.col("after"))).alias("same_age"),
    )
    by_product = days.groupBy("product_key").agg(
        F.sum("added").alias("added_fact_rows"),
        F.sum(F.when(~F.col("same_age"), F.col("known_rows"))).alias("corrected_age_rows"),
    )
    seen = lambda state, suffix: state["dim_product"].select(
        "product_key", "product_category", "model_name",
        F.col("first_seen_date").alias(f"first_seen_{suffix}"), F.col("last_seen_date").alias(f"last_seen_{suffix}"),
    )
    old = seen(before, "before").drop("product_category", "model_name").withColumn("known", F.lit(True))
    reports = [_report("dim_product", seen(after, "after").join(old, "product_key", "left"), by_product, "product_key", "model_name")]

    # The four label dimensions share one scan of the facts: their combinations are few.
    keys = [key for _, key, _ in LABEL_DIMENSIONS.values()]
    combinations = facts.groupBy(*keys).agg(_added().alias("added"))
    for name, (_, key, label) in LABEL_DIMENSIONS.items():
        rows = combinations.groupBy(key).agg(F.sum("added").alias("added_fact_rows"))
        old = before[name].select(key, F.lit(True).alias("known"))
        reports.append(_report(name, after[name].select(key, label).join(old, key, "left"), rows, key, label))

    moved = ~F.col("first_seen_before").eqNullSafe(F.col("first_seen_after")) | ~F.col("last_seen_before").eqNullSafe(
        F.col("last_seen_after")
    )
    return reduce(DataFrame.unionByName, reports).filter((F.col("change") == "added") | moved | (F.col("added_fact_rows") > 0))


def _label_changes_sql(dimension: str, column: str, name: str) -> str:
    """Reference SQL of one label dimension's part."""
    return f"""
SELECT '{dimension}', NULL, member, CASE WHEN known THEN 'changed' ELSE 'added' END, NULL, NULL, NULL, NULL, added, NULL
FROM (SELECT member, bool_or(NOT late) AS known, count(*) FILTER (late AND loadable) AS added
      FROM (SELECT {column} AS member, late, loadable FROM captured WHERE {column} IS NOT NULL
            UNION ALL SELECT {name}, false, false FROM {dimension}_prior)
      GROUP BY member)
WHERE added > 0 OR NOT known"""


_LATE_SELECT_SQL = SNAP_SELECT_SQL.replace("price_observations", "price_observations_late")

# Reference SQL (DuckDB): what the late batch changes in a warehouse that holds the first one.
LATE_BATCH_CHANGES_SQL = f"""
WITH captured AS (
    SELECT *, snapshot_date IS NOT NULL AND product_category IS NOT NULL AND model_name IS NOT NULL
              AND platform IS NOT NULL AND "condition" IS NOT NULL AND stock_status IS NOT NULL AS loadable
    FROM (SELECT *, false AS late FROM ({SNAP_SELECT_SQL})
          UNION ALL SELECT *, true FROM ({_LATE_SELECT_SQL}))),
sightings AS (
    SELECT product_category, model_name, snapshot_date AS first_day, snapshot_date AS last_day, late FROM captured
    WHERE snapshot_date IS NOT NULL AND product_category IS NOT NULL AND model_name IS NOT NULL
    UNION ALL SELECT product_category, model_name, first_seen_date, last_seen_date, false FROM dim_product_prior),
products AS (
    SELECT product_category, model_name, bool_or(NOT late) AS known,
           min(first_day) FILTER (NOT late) AS first_before, min(first_day) AS first_after,
           max(last_day) FILTER (NOT late) AS last_before, max(last_day) AS last_after
    FROM sightings GROUP BY product_category, model_name),
product_rows AS (
    SELECT product_category, model_name, count(*) FILTER (late) AS added,
           count(*) FILTER (NOT late AND {month_diff('first_before', 'snapshot_date')}
                                      <> {month_diff('first_after', 'snapshot_date')}) AS corrected
    FROM captured JOIN products USING (product_category, model_name) WHERE loadable
    GROUP BY product_category, model_name)
SELECT 'dim_product' AS table_name, product_category, model_name AS member_name,
       CASE WHEN known THEN 'changed' ELSE 'added' END AS change,
       first_before AS first_seen_before, first_after AS first_seen_after,
       last_before AS last_seen_before, last_after AS last_seen_after,
       coalesce(added, 0) AS added_fact_rows, coalesce(corrected, 0) AS corrected_age_rows
FROM products LEFT JOIN product_rows USING (product_category, model_name)
WHERE NOT known OR added > 0 OR first_before IS DISTINCT FROM first_after OR last_before IS DISTINCT FROM last_after
""" + "".join(
    "UNION ALL" + _label_changes_sql(dimension, f'"{column}"', name) + "\n" for dimension, (column, _, name) in LABEL_DIMENSIONS.items()
)
