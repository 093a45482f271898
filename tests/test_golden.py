"""Worked answers on seven made-up observations (see tests/helpers.py)."""

import datetime as dt
from decimal import Decimal

import pytest

from pricelens.operators import cleaning, dimensions, events, fact, lifecycle, market
from pricelens.plans import refresh
from tests.helpers import GOLDEN, obs, raw_rows

D = Decimal
RUN = dt.datetime(2025, 1, 1, 0, 0, 0)


@pytest.fixture(scope="module")
def snap(spark):
    rows = cleaning.parse_snapshots(raw_rows(spark, GOLDEN)).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def dims(snap):
    return refresh.build_dimensions(snap, {}, RUN)


def test_dimension_sizes(dims):
    counts = {k: v.count() for k, v in dims.items()}
    assert counts == {
        "dim_date": 336,
        "dim_product": 2,
        "dim_platform": 2,
        "dim_condition": 2,
        "dim_sale_event": 2,
        "dim_stock_status": 3,
    }


def test_products_and_keys(dims):
    rows = {r.model_name: r for r in dims["dim_product"].collect()}
    assert {r.product_key for r in rows.values()} == {1, 2}
    assert (rows["N1"].first_seen_date, rows["N1"].last_seen_date) == (dt.date(2024, 2, 29),) * 2
    assert (rows["P1"].first_seen_date, rows["P1"].last_seen_date) == (dt.date(2024, 1, 31), dt.date(2024, 8, 1))
    assert all(r.updated_at is None and r.created_at == RUN for r in rows.values())


def test_fact_ages(snap, dims):
    ages = sorted(r.product_age_month for r in fact.fact_price_snapshot(snap, dims).collect())
    assert ages == sorted([0, 1, 1, 1, 1, 7, 0])


def test_lifecycle(snap, dims):
    rows = lifecycle.product_lifecycle(snap, dims["dim_product"]).collect()
    assert len(rows) == 6
    merged = [r for r in rows if r.source_row_count == 2]
    assert len(merged) == 1 and merged[0].daily_discount_pct == D("11.000000")
    assert [r.product_age_month for r in rows if r.product_age_bucket == "02. 7-12 Months"] == [7]


def test_profile(snap):
    r = market.dataset_profile(snap).first()
    assert tuple(r) == (7, dt.date(2024, 1, 31), dt.date(2024, 8, 1), 2, 2, 2)


def test_top_discounted(snap):
    rows = [tuple(r) for r in market.top_discounted_models(snap).collect()]
    assert rows == [("Phone - P1", "Phone", "P1", D("14.50"), 1), ("Laptop - N1", "Laptop", "N1", D("5.00"), 2)]


def test_event_discount_stockout(snap):
    rows = {(r.product_category, r.sale_event): (r.avg_discount_pct, r.out_of_stock_rate_pct)
            for r in events.event_discount_stockout(snap).collect()}
    assert rows == {
        ("Laptop", "None"): (D("5.00"), D("0.00")),
        ("Phone", "Sale A"): (D("20.00"), D("50.00")),
        ("Phone", "None"): (D("11.75"), D("0.00")),
    }


def test_platform_comparison(snap):
    rows = {(r.product_category, r.condition): tuple(r)[2:]
            for r in market.platform_comparison(snap, ("Shopwell", "Cartly")).collect()}
    assert rows[("Phone", "New")] == (D("870.00"), D("825.00"), D("13.00"), D("17.50"), 4, 2)
    assert rows[("Laptop", "Used")] == (D("1900.00"), None, D("5.00"), None, 1, 0)


def test_platform_comparison_all(snap):
    rows = [tuple(r) for r in market.platform_comparison_all(snap).collect()]
    assert rows == [
        ("Laptop", "Used", "Shopwell", D("1900.00"), D("5.00"), 1, D("1900.00"), D("0.00"), 1),
        ("Phone", "New", "Cartly", D("825.00"), D("17.50"), 2, D("855.00"), D("-3.51"), 1),
        ("Phone", "New", "Shopwell", D("870.00"), D("13.00"), 4, D("855.00"), D("1.75"), 2),
    ]


def test_platform_comparison_all_ties_and_missing_prices(spark):
    # Made-up marketplaces: two tie on price, one has no valid price, one has
    # no platform label.
    raw = raw_rows(spark, [
        obs("2024-03-01", "Tablet", "T1", "Alpha", "New", "None", "In Stock", 500, 400, 20),
        obs("2024-03-01", "Tablet", "T1", "Beta", "New", "None", "In Stock", 500, 400, 20),
        obs("2024-03-02", "Tablet", "T1", "Gamma", "New", "None", "In Stock", 500, 460, 8),
        obs("2024-03-02", "Tablet", "T1", "Delta", "New", "None", "In Stock", 500, None, 8),
        obs("2024-03-03", "Tablet", "T1", None, "New", "None", "In Stock", 500, 380, 24),
    ])
    rows = [tuple(r) for r in market.platform_comparison_all(cleaning.parse_snapshots(raw)).collect()]
    # Group mean over the four priced rows: (400 + 400 + 460 + 380) / 4 = 410.
    assert rows == [
        ("Tablet", "New", None, D("380.00"), D("24.00"), 1, D("410.00"), D("-7.32"), 1),
        ("Tablet", "New", "Alpha", D("400.00"), D("20.00"), 1, D("410.00"), D("-2.44"), 2),
        ("Tablet", "New", "Beta", D("400.00"), D("20.00"), 1, D("410.00"), D("-2.44"), 2),
        ("Tablet", "New", "Gamma", D("460.00"), D("8.00"), 1, D("410.00"), D("12.20"), 3),
        ("Tablet", "New", "Delta", None, D("8.00"), 1, D("410.00"), None, None),
    ]


def _star(snap):
    return fact.star_from_snapshots(snap, dimensions.product_seen_dates(snap))


def test_lifecycle_price_index_age0(snap):
    rows = [tuple(r) for r in lifecycle.lifecycle_price_index_age0(_star(snap)).collect()]
    # P1's base is its one age-0 price, 950; age 1 is 3380 / (4 x 950).
    assert rows == [
        ("Laptop", 0, 1, 1, D("100.00")),
        ("Phone", 0, 1, 1, D("100.00")),
        ("Phone", 1, 4, 1, D("88.95")),
        ("Phone", 7, 1, 1, D("84.21")),
    ]


def test_lifecycle_price_index_age0_needs_a_priced_first_month(spark):
    # Made-up products: T1 is first seen without a price, so it has no base and
    # is left out at every age; T2 has a base of 500.
    raw = raw_rows(spark, [
        obs("2024-03-01", "Tablet", "T1", "Alpha", "New", "None", "In Stock", 500, None, 8),
        obs("2024-04-01", "Tablet", "T1", "Alpha", "New", "None", "In Stock", 500, 400, 20),
        obs("2024-03-10", "Tablet", "T2", "Alpha", "New", "None", "In Stock", 600, 500, 17),
        obs("2024-04-10", "Tablet", "T2", "Alpha", "New", "None", "In Stock", 600, 450, 25),
        obs("2024-04-11", "Tablet", "T2", "Beta", "New", "None", "In Stock", 600, 440, 27),
    ])
    rows = [tuple(r) for r in lifecycle.lifecycle_price_index_age0(_star(cleaning.parse_snapshots(raw))).collect()]
    assert rows == [("Tablet", 0, 1, 1, D("100.00")), ("Tablet", 1, 2, 1, D("89.00"))]


def test_monthly_trend(snap):
    rows = [tuple(r)[1:] for r in market.monthly_price_trend(snap).collect() if r.product_category == "Phone"]
    assert rows == [
        (dt.date(2024, 1, 1), D("950.00"), D("5.00"), None, None),
        (dt.date(2024, 2, 1), D("845.00"), D("15.50"), D("-11.05"), D("10.50")),
        (dt.date(2024, 8, 1), D("800.00"), D("20.00"), D("-5.33"), D("4.50")),
    ]


def test_time_to_markdown(snap):
    rows = lifecycle.time_to_markdown(snap).collect()
    assert rows[0].model_name == "N1" and rows[0].markdown_status == "Never reached 20% Discount"
    p1 = rows[1]
    assert (p1.first_markdown_date, p1.days_to_markdown, p1.months_to_markdown) == (dt.date(2024, 2, 20), 20, 1)


def test_controlled_lift(snap):
    rows = [tuple(r) for r in events.controlled_event_lift(snap).collect()]
    assert rows == [("Phone", "Sale A", 1, 1, D("25.00"), D("11.00"), D("14.00"))]


def test_unmatched_lift_and_coverage(snap):
    assert tuple(events.event_discount_lift(snap).first()) == (D("20.00"), D("10.40"), D("9.60"))
    assert tuple(events.event_coverage(snap).first()) == (2, 7, D("28.57"))


def test_calendar_attributes(spark):
    rows = {r.date_key: r for r in dimensions.calendar(spark, dt.date(2021, 1, 3), dt.date(2021, 1, 3), RUN).collect()}
    r = rows[dt.date(2021, 1, 3)]
    assert (r.day_name, r.day_of_week_number, r.week_number, r.is_weekend, r.year) == ("Sunday", 7, 53, True, 2021)
    r = dimensions.calendar(spark, dt.date(2024, 12, 30), dt.date(2024, 12, 30), RUN).first()
    assert (r.day_name, r.day_of_week_number, r.week_number, r.is_weekend) == ("Monday", 1, 1, False)
    assert (r.quarter_name, r.month_name, r.year_month, r.year_month_number) == ("Q4", "December", "2024-12", 202412)
