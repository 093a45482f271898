import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.operators import checks, cleaning, dimensions, events, fact, lifecycle, market
from pricelens.plans import refresh
from pricelens.functions.rounding import mean_rounded
from tests.helpers import obs, raw_rows

RUN = dt.datetime(2025, 1, 1)


def snap_of(spark, rows):
    return cleaning.parse_snapshots(raw_rows(spark, rows))


def test_age_buckets(spark):
    ages = [6, 7, 12, 13, 24, 25, 36, 37, 0]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    got = [r.b for r in df.select(lifecycle.age_bucket(F.col("a")).alias("b")).collect()]
    assert [int(b[:2]) for b in got] == [1, 2, 2, 3, 3, 4, 4, 5, 1]


def test_rounded_means_tie_in_rank(spark):
    rows = [obs("2024-01-01", "C", "Model A", "A", "New", "None", "In Stock", 1, 1, "10.001"),
            obs("2024-01-01", "C", "Model B", "A", "New", "None", "In Stock", 1, 1, "10.004")]
    ranks = {r.model_name: r.discount_rank for r in market.top_discounted_models(snap_of(spark, rows)).collect()}
    assert ranks == {"Model A": 1, "Model B": 1}


def test_zero_previous_price_gives_null_change(spark):
    rows = [obs("2024-01-01", "C", "M", "A", "New", "None", "In Stock", 1, 0, 1),
            obs("2024-02-01", "C", "M", "A", "New", "None", "In Stock", 1, 5, 1)]
    r = market.monthly_price_trend(snap_of(spark, rows)).collect()[1]
    assert r.price_mom_pct is None and r.discount_mom_change_pp == Decimal("0.00")


def test_rounded_daily_mean_reaches_threshold(spark):
    rows = [obs("2024-01-01", "C", "M", "A", "New", "None", "In Stock", 1, 1, "19.99"),
            obs("2024-01-01", "C", "M", "B", "New", "None", "In Stock", 1, 1, "20.00")]
    r = lifecycle.time_to_markdown(snap_of(spark, rows)).first()
    assert r.first_markdown_date == dt.date(2024, 1, 1) and r.months_to_markdown == 0


def test_one_baseline_serves_two_events_and_null_platform_never_matches(spark):
    rows = [obs("2024-03-02", "C", "M", "A", "New", "None", "In Stock", 1, 1, 10),
            obs("2024-03-12", "C", "M", "A", "New", "Spring", "In Stock", 1, 1, 30),
            obs("2024-03-25", "C", "M", "A", "New", "Flash", "In Stock", 1, 1, 20),
            obs("2024-03-02", "C", "M", None, "New", "None", "In Stock", 1, 1, 10),
            obs("2024-03-12", "C", "M", "", "New", "Spring", "In Stock", 1, 1, 50)]
    rows = {r.sale_event: (r.matched_comparison_count, r.baseline_avg_discount_pct, r.controlled_event_lift_pp)
            for r in events.controlled_event_lift(snap_of(spark, rows)).collect()}
    assert rows == {"Spring": (1, Decimal("10.00"), Decimal("20.00")),
                    "Flash": (1, Decimal("10.00"), Decimal("10.00"))}


def test_case_variants_are_distinct_members(spark):
    rows = [obs("2024-01-01", "C", "M", p, "New", "None", "In Stock", 1, 1, 1) for p in ("Shopwell", "shopwell", " Shopwell ")]
    dim = dimensions.dim_platform(snap_of(spark, rows), None, RUN)
    assert sorted(r.platform_name for r in dim.collect()) == ["Shopwell", "shopwell"]


def test_mean_is_rounded_once(spark):
    # 50,000 values of 0.01 and 50,001 of 0: the exact mean 0.0049999... rounds to 0.00.
    df = spark.range(100_001).select(
        F.when(F.col("id") < 50_000, F.lit("0.01")).otherwise(F.lit("0")).cast("decimal(12,4)").alias("x")
    )
    assert df.agg(mean_rounded("x")).first()[0] == Decimal("0.00")


def test_late_earlier_date_widens_product_and_keeps_key(spark):
    first = snap_of(spark, [obs("2024-05-10", "C", "M", "A", "New", "None", "In Stock", 1, 1, 1)])
    dim1 = dimensions.dim_product(first, None, RUN)
    later = snap_of(spark, [obs("2024-03-01", "C", "M", "A", "New", "None", "In Stock", 1, 1, 1),
                             obs("2024-03-01", "C", "Model B", "A", "New", "None", "In Stock", 1, 1, 1)])
    run2 = dt.datetime(2025, 2, 1)
    dim2 = {r.model_name: r for r in dimensions.dim_product(later, dim1, run2).collect()}
    assert dim2["M"].product_key == 1 and dim2["M"].first_seen_date == dt.date(2024, 3, 1)
    assert dim2["M"].last_seen_date == dt.date(2024, 5, 10) and dim2["M"].updated_at == run2
    assert dim2["Model B"].product_key == 2 and dim2["Model B"].updated_at is None
    # Rerunning later on the refreshed dimension changes nothing.
    refreshed = dimensions.dim_product(later, dim1, run2)
    again = {r.model_name: tuple(r) for r in dimensions.dim_product(later, refreshed, dt.datetime(2025, 3, 1)).collect()}
    assert again == {k: tuple(v) for k, v in dim2.items()}


def test_no_valid_date_fails_the_refresh(spark):
    bad = snap_of(spark, [obs("2025", "C", "M", "A", "New", "None", "In Stock", 1, 1, 1)])
    with pytest.raises(dimensions.NoValidDateError):
        refresh.build_dimensions(bad, {}, RUN)


def test_new_keys_follow_the_current_maximum(spark):
    existing = spark.createDataFrame([(3, "New", RUN), (7, "Used", RUN)], "condition_key bigint, condition_name string, created_at timestamp")
    rows = [obs("2024-01-01", "C", "M", "A", c, "None", "In Stock", 1, 1, 1) for c in ("Used", "Open Box", "Mint", "Mint", None)]
    keyed = dimensions.assign_surrogate_keys(
        snap_of(spark, rows).select(F.col("condition").alias("condition_name")), existing, ["condition_name"], "condition_key"
    ).collect()
    got = {r.condition_name: (r.condition_key, r.is_new) for r in keyed}
    assert got["New"] == (3, False) and got["Used"] == (7, False)
    assert sorted(got[n][0] for n in ("Open Box", "Mint")) == [8, 9]
    assert got["Mint"][1] and len(got) == 4


def test_numbering_is_dense_and_unique_over_many_members(spark):
    members = spark.range(5000).select(F.format_string("label-%05d", "id").alias("name"))
    keys = [r.k for r in dimensions.number_members(members, ["name"], "k", 100, buckets=16).collect()]
    assert sorted(keys) == list(range(101, 5101))


def test_audit_finds_planted_violations(spark):
    dims = {
        "dim_date": dimensions.calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 2), RUN),
        "dim_product": spark.createDataFrame(
            [(1, "C", "M", None, None, RUN, None), (2, "C", "M", None, None, RUN, None)],
            "product_key bigint, product_category string, model_name string, first_seen_date date, last_seen_date date, created_at timestamp, updated_at timestamp"),
        "dim_platform": spark.createDataFrame([(1, "P" * 101, RUN)], "platform_key bigint, platform_name string, created_at timestamp"),
        "dim_condition": spark.createDataFrame([(1, "New", RUN)], "condition_key bigint, condition_name string, created_at timestamp"),
        "dim_sale_event": spark.createDataFrame([(1, "None", RUN)], "sale_event_key bigint, sale_event_name string, created_at timestamp"),
        "dim_stock_status": spark.createDataFrame([(1, "In Stock", RUN)], "stock_status_key bigint, stock_status_name string, created_at timestamp"),
    }
    fact_rows = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1, 1, 1, 1, 1, RUN), (2, dt.date(2024, 1, 1), 9, 1, 1, 1, 1, RUN)],
        "price_snapshot_key bigint, date_key date, product_key bigint, platform_key bigint, condition_key bigint, sale_event_key bigint, stock_status_key bigint, loaded_at timestamp")
    found = {(r.table_name, r.rule): r.violation_count for r in checks.audit_constraints(dims, fact_rows).collect()}
    assert len(found) == 30
    assert found[("dim_product", "natural_key_unique")] == 1
    assert found[("dim_platform", "label_length")] == 1
    assert found[("fact_price_snapshot", "fk_product")] == 1
    assert sum(found.values()) == 3


def test_dropped_reasons_sum_to_the_gap(spark):
    rows = [obs("x", "C", "M", "A", "New", None, "In Stock", 1, 1, 1),
            obs("2024-01-01", None, None, "A", "New", None, "In Stock", 1, 1, 1),
            obs("2024-01-01", "C", "M", "", "New", None, "", 1, 1, 1),
            obs("2024-01-01", "C", "M", "A", "New", "  ", "In Stock", 1, 1, 1)]
    s = snap_of(spark, rows)
    got = {r.reason: r.row_count for r in fact.dropped_rows_by_reason(s).collect()}
    assert got == {"invalid_date": 1, "missing_category": 1, "missing_model": 0, "missing_platform": 1,
                   "missing_condition": 0, "missing_stock_status": 0}
    dims = refresh.build_dimensions(s, {}, RUN)
    assert fact.fact_price_snapshot(s, dims).count() == 1


def test_row_before_a_stale_first_sighting(spark):
    rows = [obs("2024-01-20", "C", "M", "A", "New", "None", "In Stock", 1, 1, 5),
            obs("2024-03-05", "C", "M", "A", "New", "None", "In Stock", 1, 1, 7)]
    s = snap_of(spark, rows)
    dims = refresh.build_dimensions(s, {}, RUN)
    # The published product says first seen in March: the January row is older.
    stale = dims["dim_product"].withColumn("first_seen_date", F.lit(dt.date(2024, 3, 1)))
    dims = {**dims, "dim_product": stale}
    ages = sorted(r.product_age_month for r in fact.fact_price_snapshot(s, dims).collect())
    assert ages == [-2, 0]
    lifecycle_rows = lifecycle.product_lifecycle(s, stale).collect()
    assert [r.snapshot_date for r in lifecycle_rows] == [dt.date(2024, 3, 5)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.decimals(min_value=-1000, max_value=1000, places=4, allow_nan=False), min_size=1, max_size=30))
def test_rounded_mean_matches_exact_decimal_arithmetic(spark, values):
    from decimal import ROUND_HALF_UP

    df = spark.createDataFrame([(v,) for v in values], "x decimal(12,4)")
    got = df.agg(mean_rounded("x", 2).alias("m2"), mean_rounded("x", 6, 18).alias("m6")).first()
    exact = sum(values) / len(values)
    assert got.m2 == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got.m6 == exact.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
