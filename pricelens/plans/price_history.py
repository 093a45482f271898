"""The stored price history, kept up to date with late and back-dated observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pricelens.functions.joins import lookup
from pricelens.operators.price_periods import OFFER, added_days, daily_prices, price_periods
from pricelens.sources.warehouse import Warehouse, version_of

DAYS, HISTORY = "daily_prices", "price_history"


def update_price_history(snap: DataFrame, warehouse: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Add parsed snapshots to the stored history, or begin it with them; returns the history.

    The prices of each day are stored beside the periods, because a back-dated observation can
    split a period. Only offers among the new snapshots get new periods; the others are carried
    over. Both tables are published together.
    """
    spark, version = warehouse.spark, version_of(run_ts)
    new = spark.read.parquet(warehouse.write(daily_prices(snap), "new_daily_prices", version))
    days, history = warehouse.table(DAYS), warehouse.table(HISTORY)
    written = {DAYS: warehouse.write(new if days is None else added_days(days, new), DAYS, version)}
    days = spark.read.parquet(written[DAYS])
    if history is None:
        periods = price_periods(days)
    else:
        touched = new.select(*OFFER).distinct()
        untouched = history.join(touched, list(OFFER), "left_anti")
        periods = price_periods(lookup(days, touched, OFFER).select(*days.columns)).unionByName(untouched)
    written[HISTORY] = warehouse.write(periods, HISTORY, version)
    warehouse.commit(written, run_ts)
    return warehouse.table(HISTORY)
