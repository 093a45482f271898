"""Queries whose values are partly open (keys, run stamps) or estimated, checked
against exact values, brute force in Python, and the laws they must keep."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.plans import jobs
from pricelens.schema import LABEL_DIMENSIONS
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_profile_is_within_five_percent(spark, folder):
    exact = jobs.dataset_profile(spark, folder).first()
    approx = jobs.approx_dataset_profile(spark, folder).first()
    assert tuple(approx)[:3] == tuple(exact)[:3]
    for column in ("total_category", "total_models", "total_platforms"):
        assert abs(approx[column] - exact[column]) <= 0.05 * exact[column], column


def test_approx_median_is_an_observed_value_near_the_middle(spark, folder):
    months = sorted(
        r.months_to_markdown
        for r in jobs.time_to_markdown(spark, folder).collect()
        if r.months_to_markdown is not None
    )
    got = jobs.approx_median_time_to_markdown(spark, folder).first()
    assert got.reached_products == len(months)
    assert got.median_months in months
    middle = (len(months) + 1) / 2
    ranks = [i + 1 for i, m in enumerate(months) if m == got.median_months]
    assert min(abs(r - middle) for r in ranks) <= 0.01 * len(months) + 0.5


def test_exact_median_matches_python(spark, folder):
    import statistics

    months = [r.months_to_markdown for r in jobs.time_to_markdown(spark, folder).collect()
              if r.months_to_markdown is not None]
    got = jobs.median_time_to_markdown(spark, folder).first()
    assert got.median_months == float(statistics.median(months))


def test_calendar_rows_match_python(spark, folder):
    prior = {r.date_key for r in spark.read.parquet(f"{folder}/dim_date_prior.parquet").select("date_key").collect()}
    snap = jobs.snap(spark, folder)
    lo, hi = snap.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    rows = jobs.dim_date(spark, folder).collect()
    keys = [r.date_key for r in rows]
    assert len(keys) == len(set(keys))
    expected_days = {lo + dt.timedelta(days=i) for i in range((dt.date(hi.year, 12, 31) - lo).days + 1)}
    assert set(keys) == expected_days | prior
    for r in rows:
        if r.date_key in prior:
            continue
        d = r.date_key
        assert (r.year, r.month_number, r.day_number) == (d.year, d.month, d.day)
        assert r.quarter_number == (d.month - 1) // 3 + 1 and r.quarter_name == f"Q{r.quarter_number}"
        assert r.month_name == calendar.month_name[d.month] and r.day_name == calendar.day_name[d.weekday()]
        assert r.year_month == f"{d.year:04d}-{d.month:02d}" and r.year_month_number == d.year * 100 + d.month
        assert r.day_of_week_number == d.isoweekday() and r.is_weekend == (d.isoweekday() >= 6)
        assert r.week_number == d.isocalendar()[1]


def test_product_upsert_laws(spark, folder):
    prior = {(r.product_category, r.model_name): r for r in spark.read.parquet(f"{folder}/dim_product_prior.parquet").collect()}
    seen = {(r.product_category, r.model_name): r for r in jobs.product_seen_dates(spark, folder).collect()}
    out = {(r.product_category, r.model_name): r for r in jobs.dim_product(spark, folder).collect()}
    assert set(out) == set(prior) | set(seen)
    m = max(r.product_key for r in prior.values())
    new_keys = sorted(out[k].product_key for k in out if k not in prior)
    assert new_keys == list(range(m + 1, m + 1 + len(new_keys)))

    def earliest(*ds):
        ds = [d for d in ds if d is not None]
        return min(ds) if ds else None

    def latest(*ds):
        ds = [d for d in ds if d is not None]
        return max(ds) if ds else None

    for k, r in out.items():
        p, s = prior.get(k), seen.get(k)
        if p is not None:
            assert (r.product_key, r.created_at) == (p.product_key, p.created_at)
            assert r.first_seen_date == earliest(p.first_seen_date, s and s.first_seen_date)
            assert r.last_seen_date == latest(p.last_seen_date, s and s.last_seen_date)
            changed = (r.first_seen_date, r.last_seen_date) != (p.first_seen_date, p.last_seen_date)
            if changed:
                assert r.updated_at is not None and r.updated_at != p.updated_at
            else:
                assert r.updated_at == p.updated_at
        else:
            assert (r.first_seen_date, r.last_seen_date) == (s.first_seen_date, s.last_seen_date)
            assert r.updated_at is None


@pytest.mark.parametrize("dimension", sorted(LABEL_DIMENSIONS))
def test_label_dimension_laws(spark, folder, dimension):
    column, key, name = LABEL_DIMENSIONS[dimension]
    prior = {r[name]: r for r in spark.read.parquet(f"{folder}/{dimension}_prior.parquet").collect()}
    labels = {r[0] for r in jobs.snap(spark, folder).select(column).distinct().collect() if r[0] is not None}
    out = {r[name]: r for r in getattr(jobs, dimension)(spark, folder).collect()}
    assert set(out) == set(prior) | labels
    for n, p in prior.items():
        assert tuple(out[n]) == tuple(p)
    m = max(p[key] for p in prior.values())
    assert sorted(out[n][key] for n in out if n not in prior) == list(range(m + 1, m + 1 + len(set(out) - set(prior))))
