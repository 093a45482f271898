"""The whole analysis script in one run: nine stored tables from one reading of the raw text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pricelens.operators import cleaning, dimensions, events, lifecycle, market
from pricelens.operators import duckdb_sql as q
from pricelens.operators.checks import table_row_counts
from pricelens.sources.warehouse import Warehouse, version_of

SNAPSHOTS = "parse_snapshots"


def analysis_run(raw: DataFrame, warehouse: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Store the typed snapshots, compute the lifecycle rollup and the seven analyses from them, and
    publish all nine tables together; returns the row count of each.

    A run on the same input replaces the tables by equal ones. A run that fails publishes nothing.
    """
    spark, version = warehouse.spark, version_of(run_ts)
    written = {SNAPSHOTS: warehouse.write(cleaning.parse_snapshots(raw), SNAPSHOTS, version)}
    snap = spark.read.parquet(written[SNAPSHOTS])
    products = spark.read.parquet(warehouse.write(dimensions.dim_product(snap, None, run_ts), "products", version))
    results = {
        "product_lifecycle": lifecycle.product_lifecycle(snap, products),
        "dataset_profile": market.dataset_profile(snap),
        "top_discounted_models": market.top_discounted_models(snap),
        "event_discount_stockout": events.event_discount_stockout(snap),
        "platform_comparison": market.platform_comparison(snap),
        "monthly_price_trend": market.monthly_price_trend(snap),
        "time_to_markdown": lifecycle.time_to_markdown(snap),
        "controlled_event_lift": events.controlled_event_lift(snap),
    }
    for name, df in results.items():
        written[name] = warehouse.write(df, name, version)
    warehouse.commit(written, run_ts)
    return table_row_counts(warehouse.tables(written))


# Reference SQL (DuckDB): each table counted from the raw rows.
_LIFECYCLE_GROUPS_SQL = f"""{q.SNAP_CTE}
SELECT DISTINCT snapshot_date, product_category, model_name, platform, "condition", sale_event, stock_status
FROM snap
WHERE snapshot_date IS NOT NULL AND product_category IS NOT NULL AND model_name IS NOT NULL AND discount_pct IS NOT NULL
"""
ANALYSIS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in {
        SNAPSHOTS: cleaning.PARSE_SNAPSHOTS_SQL,
        "product_lifecycle": _LIFECYCLE_GROUPS_SQL,
        "dataset_profile": market.DATASET_PROFILE_SQL,
        "top_discounted_models": market.TOP_DISCOUNTED_MODELS_SQL,
        "event_discount_stockout": events.EVENT_DISCOUNT_STOCKOUT_SQL,
        "platform_comparison": market.PLATFORM_COMPARISON_SQL,
        "monthly_price_trend": market.MONTHLY_PRICE_TREND_SQL,
        "time_to_markdown": lifecycle.TIME_TO_MARKDOWN_SQL,
        "controlled_event_lift": events.CONTROLLED_EVENT_LIFT_SQL,
    }.items()
)
