"""Discount forecasts, price periods, monthly sketches and the stored analysis run."""

import datetime as dt
import math
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricelens.operators import forecast, price_periods, price_sketches
from pricelens.operators.price_periods import PRICE_HISTORY_SQL
from pricelens.plans import analysis, jobs
from pricelens.plans.price_history import update_price_history
from pricelens.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.reference_sql import assert_same_rows

RUN = dt.datetime(2025, 1, 1)


def test_forecast_beats_the_mean_of_its_category(spark, sf_dir):
    known = jobs.snap(spark, sf_dir).filter("discount_pct is not null")
    means = {r[0]: float(r[1]) for r in known.groupBy("product_category").agg(F.avg("discount_pct")).collect()}
    overall = float(known.agg(F.avg("discount_pct")).first()[0])
    error = plain = 0.0
    for r in jobs.discount_forecast(spark, sf_dir).collect():
        assert 0 <= r.predicted_discount_pct <= 100
        error += r.row_count * abs(r.predicted_discount_pct - r.actual_discount_pct)
        plain += r.row_count * abs(means.get(r.product_category, overall) - r.actual_discount_pct)
    assert error <= 0.5 * plain


def test_later_prices_never_change_a_forecast(spark):
    known, later = (jobs.snap(spark, data_dir("sf0.001"), t) for t in ("price_observations", "price_observations_late"))
    folder = tempfile.mkdtemp(prefix="model-")
    forecast.fit_discount_model(known).save(f"{folder}/m")
    model = forecast.DiscountModel.load(spark, f"{folder}/m")

    def predicted(rows):
        got = forecast.discount_forecast(model, rows, dt.date(2026, 6, 30)).drop("actual_discount_pct", "row_count").collect()
        return {tuple(r)[:6]: round(r.predicted_discount_pct, 9) for r in got}

    changed = later.withColumns({"discount_pct": F.lit(1).cast("decimal(12,4)"), "current_price_usd": F.lit(None).cast("decimal(18,2)"), "stock_status": F.lit("Gone")})
    whole = later.withColumn("discount_pct", F.coalesce("discount_pct", F.lit(9).cast("decimal(12,4)")))
    assert predicted(changed) == predicted(whole)
    # A model that was never seen is forecast too.
    assert all(v is not None for v in predicted(later.withColumn("model_name", F.lit("Brand New"))).values())


def test_nothing_to_learn_is_an_error(spark):
    with pytest.raises(forecast.NothingToLearnError):
        forecast.fit_discount_model(jobs.snap(spark, data_dir("sf0.001")).limit(0))


def test_price_history_matches_its_sql(spark, sf_dir):
    assert assert_same_rows(jobs.price_history(spark, sf_dir), PRICE_HISTORY_SQL, sf_dir) > 0


def test_late_rows_split_periods_as_if_known_from_the_start(spark):
    days = [("2024-01-01", 5), ("2024-01-04", 5), ("2024-01-09", 5), ("2024-01-09", 6), ("2024-01-12", 6)]
    late = [("2024-01-06", 7), ("2024-01-04", 5), ("2023-12-30", 6)]
    schema = "snapshot_date date, price int, product_category string, model_name string, platform string, condition string"

    def rows(some, model="P1"):
        made_up = [(dt.date.fromisoformat(d), p, "Phone", model, "Shopwell", "New") for d, p in some]
        return spark.createDataFrame(made_up, schema).withColumn("current_price_usd", F.col("price").cast("decimal(18,2)"))

    parts, whole = (Warehouse(spark, tempfile.mkdtemp(prefix="wh-")) for _ in range(2))
    update_price_history(rows(days).unionByName(rows(days, "P2")), parts, RUN)
    got = update_price_history(rows(late), parts, RUN)
    once = update_price_history(rows(days + late).unionByName(rows(days, "P2")), whole, RUN)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, once.collect()))
    first = sorted((str(r.valid_from), str(r.valid_to), int(r.current_price_usd), r.observed_days, r.row_count) for r in got.collect() if r.model_name == "P1")
    assert first == [
        ("2023-12-30", "2023-12-31", 6, 1, 1), ("2024-01-01", "2024-01-05", 5, 2, 3), ("2024-01-06", "2024-01-08", 7, 1, 1),
        ("2024-01-09", "2024-01-11", 5, 1, 1), ("2024-01-09", "None", 6, 2, 2),
    ]


def test_trailing_year_stays_within_its_bounds(spark, sf_dir):
    both = jobs.snap(spark, sf_dir).unionByName(jobs.snap(spark, sf_dir, "price_observations_late"))
    months = defaultdict(list)
    for r in both.filter("snapshot_date is not null").select("product_category", "snapshot_date", "model_name", "current_price_usd").collect():
        months[r[0], r[1].year * 12 + r[1].month - 1].append((r[2], r[3]))
    got = jobs.trailing_year_prices(spark, sf_dir).collect()
    assert {(r[0], r[1].year * 12 + r[1].month - 1) for r in got} == set(months) and len(got) == len(months)
    for r in got:
        at = r.month_start.year * 12 + r.month_start.month - 1
        year = [x for m in range(at - 11, at + 1) for x in months.get((r.product_category, m), ())]
        assert r.row_count == len(year)
        models = len({m for m, _ in year if m is not None})
        assert abs(r.model_count - models) <= 0.05 * models
        prices = sorted(float(p) for _, p in year if p is not None)
        for q, value in ((0.5, r.median_price_usd), (0.9, r.p90_price_usd)):
            if not prices:
                assert value is None
                continue
            e = max(2, 0.02 * len(prices))
            low, high = max(1, math.ceil(q * len(prices) - e)), min(len(prices), math.floor(q * len(prices) + e))
            assert prices[low - 1] <= value <= prices[high - 1]


def test_summaries_of_rows_without_prices(spark):
    rows = spark.createDataFrame([(dt.date(2024, 5, 3), None, None, None)], "snapshot_date date, product_category string, model_name string, current_price_usd decimal(18,2)")
    once = price_sketches.monthly_summary(rows)
    got = price_sketches.trailing_year_prices(price_sketches.merged_summaries(once.unionByName(once))).collect()
    assert [tuple(r) for r in got] == [(None, dt.date(2024, 5, 1), 2, 0, None, None)]


def test_analysis_run_counts_match_their_sql(spark, sf_dir):
    assert assert_same_rows(jobs.analysis_run(spark, sf_dir), analysis.ANALYSIS_RUN_SQL, sf_dir) == 9


def test_stored_analyses_equal_their_queries(spark):
    folder, wh = data_dir("sf0.001"), Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    analysis.analysis_run(jobs.raw(spark, folder), wh, RUN)
    for name in ("monthly_price_trend", "controlled_event_lift", "time_to_markdown", "platform_comparison"):
        expected = getattr(jobs, name)(spark, folder)
        assert wh.table(name).columns == expected.columns
        assert Counter(map(tuple, wh.table(name).collect())) == Counter(map(tuple, expected.collect())), name


def test_only_days_are_ordered_across_the_prices_of_an_offer(spark, capsys):
    schema = "product_category string, model_name string, platform string, condition string, snapshot_date date, current_price_usd decimal(18,2), row_count bigint"
    price_periods.price_periods(spark.createDataFrame([], schema).repartition(2)).explain("formatted")
    windows = re.findall(r"\) Window\nInput \[\d+\]: (.*)\nArguments: (.*)", capsys.readouterr().out)
    assert windows
    for rows, arguments in windows:
        assert "current_price_usd" in arguments or "current_price_usd" not in rows
