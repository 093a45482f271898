"""Event prices against recent lows, and the start of the steep markdown phase."""

import numpy as np
import pytest

from pricelens.operators import cleaning
from pricelens.operators.bargains import (
    CHEAPEST_MARKETPLACE_SQL,
    EVENT_PRICE_VS_RECENT_LOW_SQL,
    bent_line,
    cheapest_marketplace,
    markdown_phase_start,
)
from pricelens.plans import jobs
from tests.helpers import obs, raw_rows
from tests.reference_sql import assert_same_rows


def test_event_prices_match_reference_sql(spark, sf_dir):
    assert_same_rows(jobs.event_price_vs_recent_low(spark, sf_dir), EVENT_PRICE_VS_RECENT_LOW_SQL, sf_dir)


def test_cheapest_marketplaces_match_reference_sql(spark, sf_dir):
    assert assert_same_rows(jobs.cheapest_marketplace(spark, sf_dir), CHEAPEST_MARKETPLACE_SQL, sf_dir) > 0


def test_prices_stand_until_the_next_observed_day(spark):
    seen = lambda day, platform, price: obs(day, "Phone", "P1", platform, "New", None, None, None, price, None)
    rows = [seen("2024-02-28", "A", 10), seen("2024-03-02", "A", 30), seen("2024-03-02", "A", 20)]  # 10, 10, 10, 20
    rows += [seen("2024-02-29", "B", 10), seen("2024-03-01", "B", 15), seen("2024-03-09", "B", 15)]  # from the second day on
    rows += [seen("2024-03-20", "C", 1), seen(None, "C", 1), seen("2024-03-02", "C", "n/a")]  # never beside another price
    found = {tuple(map(str, r[2:])) for r in cheapest_marketplace(cleaning.parse_snapshots(raw_rows(spark, rows * 2))).collect()}
    assert found == {("A", "3", "2", "66.67", "14.29"), ("B", "3", "2", "66.67", "14.29")}


def test_a_bend_is_found_in_rows_of_uneven_weight():
    rng = np.random.default_rng(3)
    age = np.repeat(np.arange(30.0), rng.integers(1, 40, 30))
    discount = 2 + 0.3 * age + 1.5 * np.maximum(0, age - 18) + rng.normal(0, 0.5, len(age))
    ages, rows = np.unique(age, return_counts=True)
    total = np.bincount(age.astype(int), discount)
    errors = {}
    for k in range(1, 29):  # the same fit on single rows
        sides = np.column_stack([np.ones(len(age)), age, np.maximum(0, age - k)])
        fit = np.linalg.lstsq(sides, discount, rcond=None)[0]
        errors[k] = (((discount - sides @ fit) ** 2).sum(), k, fit[1], fit[1] + fit[2])
    assert bent_line(ages, rows, total) == pytest.approx(min(errors.values())[1:])


def test_categories_without_a_steep_phase(spark):
    rows = [("flat", m, 10.0) for m in range(9)] + [("slower", m, min(m, 4) * 2.0) for m in range(9)]
    rows += [("few", 0, 1.0), ("few", 5, 9.0), ("steep", 0, 0.0), ("steep", 2, 0.0), ("steep", 4, 10.0), ("steep", 1, None)]
    star = spark.createDataFrame(rows, "product_category string, product_age_month int, discount_pct double")
    found = {r.product_category: tuple(r)[1:] for r in markdown_phase_start(star).collect()}
    assert found.pop("steep") == pytest.approx((2, 0.0, 5.0))
    assert found == dict.fromkeys(["flat", "slower", "few"], (None, None, None))
