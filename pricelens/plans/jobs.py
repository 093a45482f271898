"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder that holds
``price_observations.parquet`` (and, for warehouse jobs, the published
``dim_*_prior.parquet`` tables) and returns a DataFrame. Analyses are lazy;
small intermediate results (the product dimension) are computed once, into the
shared folder, because they are both measured, to size the lookup, and broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import bargains, checks, cleaning, dimensions, events, fact, forecast, lifecycle, market, price_sketches
from pricelens.plans import analysis, change_report, drills, load, merge_members, price_history as history, quarantine, refresh
from pricelens.schema import DIMENSION_NAMES
from pricelens.sources import warehouse
from pricelens.sources.warehouse import Warehouse, shared_folder, workspace
from pricelens.streaming import dimension_refresh, fact_load, members, rollups, unique_rows
from pricelens.streaming import source as source_stream
from pricelens.sources import snapshots as source
from pricelens.sources.snapshots import read_table


def run_timestamp() -> dt.datetime:
    """The current UTC time to the second, as naive UTC (the session time zone is UTC)."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def raw(spark: SparkSession, source_dir: str, table: str = "price_observations") -> DataFrame:
    """Raw snapshots of ``<source_dir>/<table>.parquet``, all text."""
    return source.read_snapshots(spark, source.snapshots_path(source_dir, table))


def snap(spark: SparkSession, source_dir: str, table: str = "price_observations") -> DataFrame:
    """Cleaned, typed snapshots of ``<source_dir>/<table>.parquet``."""
    return cleaning.parse_snapshots(raw(spark, source_dir, table))


def _computed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the shared folder afterwards. Unlike a cached
    table, it holds no memory and is cleaned up when no longer used."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_products(s: DataFrame) -> DataFrame:
    """The product dimension a build from ``s`` alone would publish."""
    return _computed(dimensions.dim_product(s, None, run_timestamp()))


def fresh_dimensions(s: DataFrame, run_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six dimensions built from ``s`` with no earlier state, from one scan."""
    dims = refresh.build_dimensions(s, {}, run_ts or run_timestamp())
    return {k: _computed(v) for k, v in dims.items()}


def star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star rows of a fresh build: loadable snapshots with labels and product age.

    The star-based analyses need each product's first sighting but not its
    key, so the seen dates are looked up directly."""
    s = snap(spark, source_dir)
    return fact.star_from_snapshots(s, _computed(dimensions.product_seen_dates(s)))


def _prior_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The published dimensions stored as ``<source_dir>/dim_*_prior.parquet``."""
    return {
        name: read_table(spark, source_dir, f"{name}_prior")
        for name in ("dim_date", "dim_product", "dim_platform", "dim_condition", "dim_sale_event", "dim_stock_status")
    }


# Reading and cleaning


def read_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw snapshots exactly as stored, with the declared 14-column text schema."""
    return raw(spark, source_dir)


def clean_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw snapshots with the six labels trimmed of spaces and blank labels as NULL."""
    return cleaning.clean_labels(raw(spark, source_dir))


def default_sale_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned snapshots with every missing sale event set to the no-event label."""
    return cleaning.default_sale_event(cleaning.clean_labels(raw(spark, source_dir)))


def parse_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed snapshots: the shared input of the analyses; nothing dropped."""
    return snap(spark, source_dir)


# Market analyses


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, date range and exact distinct categories, models and platforms."""
    return market.dataset_profile(snap(spark, source_dir))


def approx_dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data profile with HyperLogLog distinct counts for very large inputs."""
    return market.approx_dataset_profile(snap(spark, source_dir))


def top_discounted_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products dense-ranked by rounded mean discount; top ten ranks with ties."""
    return market.top_discounted_models(snap(spark, source_dir))


def top_discounted_models_min_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top discounted products among those with at least 100 discounted snapshots."""
    return market.top_discounted_models(snap(spark, source_dir), min_observations=100)


def platform_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Northmart and Kartzone side by side per category and condition."""
    return market.platform_comparison(snap(spark, source_dir))


def platform_comparison_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every marketplace per category and condition, ranked by mean price."""
    return market.platform_comparison_all(snap(spark, source_dir))


def monthly_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean price and discount per category with month-over-month changes."""
    return market.monthly_price_trend(snap(spark, source_dir))


def market_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: snapshots, products, mean price, discount and rating."""
    return market.market_overview(snap(spark, source_dir))


def stock_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots per stock status and each status's share."""
    return market.stock_availability(snap(spark, source_dir))


def top_priced_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest mean observed price."""
    return market.top_priced_models(snap(spark, source_dir))


def quarterly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price and discount of the loaded snapshots per year and quarter."""
    return market.quarterly_seasonality(star(spark, source_dir))


# Lifecycle analyses


def product_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lifecycle rollup per product, platform, condition, event and stock status."""
    s = snap(spark, source_dir)
    return lifecycle.product_lifecycle(s, fresh_products(s))


def time_to_markdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, the first day its daily mean discount reached 20%, and the time to it."""
    return lifecycle.time_to_markdown(snap(spark, source_dir))


def median_time_to_markdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median months to the first 20% discount among products that reached it."""
    return lifecycle.median_time_to_markdown(time_to_markdown(spark, source_dir))


def approx_median_time_to_markdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median months to the first 20% discount by a percentile sketch."""
    return lifecycle.approx_median_time_to_markdown(time_to_markdown(spark, source_dir))


def markdown_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the 20% markdown milestone."""
    return lifecycle.markdown_summary(time_to_markdown(spark, source_dir))


def discount_by_age_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily discount per age bucket and its rise over the youngest bucket."""
    return lifecycle.discount_by_age_bucket(product_lifecycle(spark, source_dir))


def price_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean observed price per age band and its change from the youngest band."""
    return lifecycle.price_by_age_band(star(spark, source_dir))


def lifecycle_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed price as a percent of launch price per category and age month."""
    return lifecycle.lifecycle_price_index(star(spark, source_dir))


def lifecycle_price_index_age0(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed price as a percent of each product's age-0 mean price, per category and age month."""
    return lifecycle.lifecycle_price_index_age0(star(spark, source_dir))


def rolling_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month rolling mean discount per category and age month."""
    return lifecycle.rolling_discount(star(spark, source_dir))


def price_erosion_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """At age 36 months, each category's price-index gap to the best category."""
    return lifecycle.price_erosion_gap(lifecycle_price_index(spark, source_dir))


def category_retention_at_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """At age 36 months: price index, rolling discount and gap per category."""
    return lifecycle.category_retention_at_age(star(spark, source_dir))


# Sale-event effectiveness


def event_discount_stockout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean discount and out-of-stock share per category and sale event."""
    return events.event_discount_stockout(snap(spark, source_dir))


def controlled_event_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like-for-like sale-event lift per category and event."""
    return events.controlled_event_lift(snap(spark, source_dir))


def mean_controlled_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of the like-for-like lifts."""
    return events.mean_controlled_lift(controlled_event_lift(spark, source_dir))


def matched_lift_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like-for-like lift averaged per category over its events."""
    return events.matched_lift_by_category(controlled_event_lift(spark, source_dir))


def matched_lift_by_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like-for-like lift averaged per event over categories."""
    return events.matched_lift_by_event(controlled_event_lift(spark, source_dir))


def event_discount_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-weighted mean discount in and out of sale events, and the difference."""
    return events.event_discount_lift(snap(spark, source_dir))


def lift_by_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event's mean discount against the no-event mean, and its gap to the best."""
    return events.lift_by_event(snap(spark, source_dir))


def event_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of snapshots that fall in a sale event."""
    return events.event_coverage(snap(spark, source_dir))


def event_price_vs_recent_low(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event prices against the lowest ordinary price of the same offer in the month before."""
    return bargains.event_price_vs_recent_low(snap(spark, source_dir))


def cheapest_marketplace(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each marketplace was the cheapest for a product on a day, and its extra cost otherwise."""
    return bargains.cheapest_marketplace(snap(spark, source_dir))


def markdown_phase_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product age at which each category's discounts begin to rise faster."""
    return bargains.markdown_phase_start(star(spark, source_dir))


def lift_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, mean discount in and out of sale events (unmatched)."""
    return events.lift_by_category(snap(spark, source_dir))


def lift_by_event_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event and platform, the lift over that platform's no-event mean."""
    return events.lift_by_event_platform(snap(spark, source_dir))


def event_effectiveness_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary: overall lift, coverage, strongest event and its lead."""
    return events.event_effectiveness_summary(snap(spark, source_dir))


# Dimensions, each refreshed from the snapshots over its published state


def product_seen_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last valid date of every product."""
    return dimensions.product_seen_dates(snap(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension refreshed over its published state."""
    prior = read_table(spark, source_dir, "dim_date_prior")
    return dimensions.dim_date(snap(spark, source_dir), prior, run_timestamp())


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension upserted over its published state."""
    prior = read_table(spark, source_dir, "dim_product_prior")
    return dimensions.dim_product(snap(spark, source_dir), prior, run_timestamp())


def _label_dim(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prior = read_table(spark, source_dir, f"{name}_prior")
    return dimensions.label_dimension(snap(spark, source_dir), prior, run_timestamp(), name)


def dim_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The platform dimension refreshed over its published state."""
    return _label_dim(spark, source_dir, "dim_platform")


def dim_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The condition dimension refreshed over its published state."""
    return _label_dim(spark, source_dir, "dim_condition")


def dim_sale_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sale-event dimension refreshed over its published state."""
    return _label_dim(spark, source_dir, "dim_sale_event")


def dim_stock_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock-status dimension refreshed over its published state."""
    return _label_dim(spark, source_dir, "dim_stock_status")


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition members with keys: published ones kept, new ones above the maximum."""
    prior = read_table(spark, source_dir, "dim_condition_prior")
    keyed = dimensions.assign_surrogate_keys(
        snap(spark, source_dir).select(F.col("condition").alias("condition_name")),
        prior,
        ["condition_name"],
        "condition_key",
    )
    return keyed.select("condition_name", "condition_key", "is_new")


# Fact and checks over a fresh build


def fact_price_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of a build from the snapshots alone (no earlier state)."""
    s = snap(spark, source_dir)
    return fact.fact_price_snapshot(s, fresh_dimensions(s))


def star_price_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of a fresh build joined back to their dimensions."""
    s = snap(spark, source_dir)
    dims = fresh_dimensions(s)
    return fact.star_price_snapshot(fact.fact_price_snapshot(s, dims), dims)


def dropped_rows_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots the fact load drops, by first failing reason."""
    return fact.dropped_rows_by_reason(snap(spark, source_dir))


# Checks


def dimension_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six published dimensions."""
    return checks.dimension_row_counts(_prior_dimensions(spark, source_dir))


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw snapshot rows against the rows a fresh fact load keeps."""
    r = raw(spark, source_dir)
    s = cleaning.parse_snapshots(r)
    return checks.reconcile_row_counts(r, fact.fact_price_snapshot(s, fresh_dimensions(s)))


# Warehouse runs. Each writes into a new folder under the cluster's shared
# folder (``spark.checkpoint.dir``) and returns what it stored.


def save_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the published platform dimension and return it as stored."""
    wh = Warehouse(spark, workspace(spark, "save_dimension"))
    return warehouse.save_dimension(read_table(spark, source_dir, "dim_platform_prior"), wh, "dim_platform")


def _refreshed(spark: SparkSession, source_dir: str, name: str, run_ts: dt.datetime):
    wh = Warehouse(spark, workspace(spark, name))
    dims = refresh.refresh_dimensions(
        snap(spark, source_dir), wh, run_ts, existing=_prior_dimensions(spark, source_dir)
    )
    return wh, dims


def _refreshed_for_load(spark: SparkSession, source_dir: str, name: str, run_ts: dt.datetime):
    """As :func:`_refreshed`, from snapshots stored typed, which are returned too, for the load."""
    wh = Warehouse(spark, workspace(spark, name))
    s = load.typed_snapshots(snap(spark, source_dir), wh, run_ts)
    return wh, refresh.refresh_dimensions(s, wh, run_ts, existing=_prior_dimensions(spark, source_dir)), s


def refresh_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all six dimensions over the published state; their new row counts."""
    _, dims = _refreshed(spark, source_dir, "refresh_dimensions", run_timestamp())
    return checks.dimension_row_counts(dims)


def reload_price_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the dimensions, rebuild the whole fact; raw and stored row counts."""
    ts = run_timestamp()
    wh, _ = _refreshed(spark, source_dir, "reload_price_fact", ts)
    return load.reload_price_fact(raw(spark, source_dir), wh, ts)


def warehouse_etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load an empty warehouse (six dimensions, then the fact); table row counts."""
    wh = Warehouse(spark, workspace(spark, "warehouse_etl_run"))
    return load.warehouse_etl_run(raw(spark, source_dir), wh, run_timestamp())


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and load, then count constraint violations per table and rule."""
    ts = run_timestamp()
    wh, dims = _refreshed(spark, source_dir, "audit_constraints", ts)
    load.reload_price_fact(raw(spark, source_dir), wh, ts)
    return checks.audit_constraints(dims, wh.table(load.FACT_TABLE))


def _absorb_late_batch(spark: SparkSession, source_dir: str, wh: Warehouse, ts: dt.datetime) -> None:
    """Refresh ``wh`` with the late batch and rebuild its fact over both batches."""
    refresh.refresh_dimensions(snap(spark, source_dir, "price_observations_late"), wh, ts)
    both = raw(spark, source_dir).unionByName(raw(spark, source_dir, "price_observations_late"))
    load.reload_price_fact(both, wh, ts)


def _late_batch_warehouse(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    """Refresh over the prior state with the first batch, then with the late batch
    (a later run), and rebuild the fact over both batches."""
    ts = run_timestamp()
    wh, _ = _refreshed(spark, source_dir, name, ts)
    _absorb_late_batch(spark, source_dir, wh, ts + dt.timedelta(seconds=1))
    return wh


def incremental_late_batch_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after refreshing with both batches in turn."""
    wh = _late_batch_warehouse(spark, source_dir, "incremental_late_batch_refresh")
    return wh.table("dim_product")


def late_batch_fact_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rebuilt over both batches after the late-batch refresh."""
    wh = _late_batch_warehouse(spark, source_dir, "late_batch_fact_rebuild")
    return load.stored_fact(wh)


def late_batch_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the first batch, absorb the late one; members, seen dates, fact rows and ages that this changed."""
    ts, names = run_timestamp(), (*DIMENSION_NAMES, load.FACT_TABLE)
    wh, _ = _refreshed(spark, source_dir, "late_batch_change_report", ts)
    load.reload_price_fact(raw(spark, source_dir), wh, ts)
    before = wh.tables(names)
    _absorb_late_batch(spark, source_dir, wh, ts + dt.timedelta(seconds=1))
    return change_report.warehouse_changes(before, wh.tables(names))


def refresh_restart_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill: stop a refresh midway, check readers, restart; row counts."""
    ts = run_timestamp()
    wh = Warehouse(spark, workspace(spark, "refresh_restart_after_failure"))
    drills.publish_state(wh, _prior_dimensions(spark, source_dir), ts - dt.timedelta(seconds=1))
    return drills.refresh_restart(snap(spark, source_dir), wh, ts)


def fact_reload_restart_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill: stop a fact reload before publishing, check readers, restart."""
    ts = run_timestamp()
    wh, _, s = _refreshed_for_load(spark, source_dir, "fact_reload_restart_after_failure", ts)
    return drills.fact_reload_restart(raw(spark, source_dir), wh, ts, snap=s)


# Streaming runs: the snapshot files of ``source_dir`` are read as a stream until every
# available file is processed. The number of micro-batches follows the data, not the files.

BATCH_BYTES = 1 << 30


def _stream_run(spark: SparkSession, source_dir: str, name: str, pattern: str, start, read=source_stream.snapshot_stream, **options):
    root = workspace(spark, name)
    stream = read(spark, source_dir, pattern, bytes_per_batch=BATCH_BYTES)
    query = start(stream, f"{root}/tables", f"{root}/checkpoint", available_now=True, **options)
    source_stream.run_available(query)
    return f"{root}/tables"


def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact loaded by the streaming job, once every file is processed."""
    tables = _stream_run(
        spark, source_dir, "stream_fact_load", "price_observations.parquet", fact_load.start_fact_load
    )
    return fact_load.read_fact(spark, tables)


def stream_label_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label members and keys kept by the streaming job over both batches."""
    tables = _stream_run(
        spark, source_dir, "stream_label_members", "price_observations*.parquet",
        members.start_label_members,
    )
    return members.read_label_members(spark, tables)


def stream_daily_discount_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lifecycle rollup maintained by the streaming job."""
    tables = _stream_run(
        spark, source_dir, "stream_daily_discount_rollup", "price_observations.parquet",
        rollups.start_lifecycle_rollup,
    )
    return rollups.read_lifecycle_rollup(spark, tables)


def stream_controlled_event_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """The like-for-like lift maintained by the streaming job."""
    tables = _stream_run(
        spark, source_dir, "stream_controlled_event_lift", "price_observations.parquet",
        rollups.start_event_lift,
    )
    return rollups.read_event_lift(spark, tables)


def stage_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed snapshots by month and return them as stored."""
    wh = Warehouse(spark, workspace(spark, "stage_snapshots"))
    return load.stage_snapshots(raw(spark, source_dir), wh, run_timestamp())


def stream_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All members of the six dimensions kept by the streaming job over the published state."""
    tables = _stream_run(
        spark, source_dir, "stream_dimension_refresh", "price_observations.parquet",
        dimension_refresh.start_dimension_refresh, published=_prior_dimensions(spark, source_dir),
    )
    return dimension_refresh.dimension_members(dimension_refresh.read_dimensions(spark, tables))


def stream_unique_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each captured row of both batches once, as kept by the streaming job."""
    tables = _stream_run(
        spark, source_dir, "stream_unique_snapshots", "price_observations*.parquet",
        unique_rows.start_unique_rows, read=source_stream.raw_stream,
    )
    return unique_rows.read_unique_rows(spark, tables)


# Runs over the stored warehouse and its by-products


def load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact and set aside, with all reasons, every raw row that it cannot hold."""
    wh = Warehouse(spark, workspace(spark, "load_with_quarantine"))
    return quarantine.load_with_quarantine(
        raw(spark, source_dir), wh, run_timestamp(), existing=_prior_dimensions(spark, source_dir)
    )


def merge_duplicate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and load, then merge members that differ only in case or both mean no event."""
    ts = run_timestamp()
    wh, _ = _refreshed(spark, source_dir, "merge_duplicate_members", ts)
    load.reload_price_fact(raw(spark, source_dir), wh, ts)
    return merge_members.merge_duplicate_members(wh, ts + dt.timedelta(seconds=1))


def remove_superseded_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse twice, delete the replaced copies; rows that readers see and rows in storage."""
    wh = _late_batch_warehouse(spark, source_dir, "remove_superseded_versions")
    wh.remove_superseded()
    names = (*DIMENSION_NAMES, load.FACT_TABLE)
    seen = checks.table_row_counts(wh.tables(names))
    stored = checks.table_row_counts({n: wh.stored(n) for n in names}).withColumnRenamed("row_count", "stored_row_count")
    return seen.join(stored, "table_name")


def analysis_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed snapshots and all eight analyses of them in one run; rows of each table."""
    return analysis.analysis_run(raw(spark, source_dir), Warehouse(spark, workspace(spark, "analysis_run")), run_timestamp())


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of validity of every offer's prices, stored from the first batch and updated with the late one."""
    wh, ts = Warehouse(spark, workspace(spark, "price_history")), run_timestamp()
    history.update_price_history(snap(spark, source_dir), wh, ts)
    return history.update_price_history(snap(spark, source_dir, "price_observations_late"), wh, ts + dt.timedelta(seconds=1))


def trailing_year_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model count and price spread over the past year, from monthly summaries that take in the late batch."""
    wh, ts = Warehouse(spark, workspace(spark, "trailing_year_prices")), run_timestamp()
    for table in ("price_observations", "price_observations_late"):
        summaries, stored = price_sketches.monthly_summary(snap(spark, source_dir, table)), wh.table("monthly_prices")
        if stored is not None:
            summaries = price_sketches.merged_summaries(stored.unionByName(summaries))
        wh.publish({"monthly_prices": summaries}, warehouse.version_of(ts), ts)
    return price_sketches.trailing_year_prices(wh.table("monthly_prices"))


def discount_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounts of the months after the first batch: forecast from it, and as the late batch shows them."""
    known, folder = snap(spark, source_dir), workspace(spark, "discount_forecast")
    forecast.fit_discount_model(known).save(folder)
    _, last = dimensions.date_bounds(known)
    model = forecast.DiscountModel.load(spark, folder)
    return forecast.discount_forecast(model, snap(spark, source_dir, "price_observations_late"), last)
