"""Loads that set rows aside, merges of equal members, and removal of replaced copies."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens.operators import cleaning
from pricelens.plans import drills, jobs, load, refresh
from pricelens.plans.change_report import LATE_BATCH_CHANGES_SQL, warehouse_changes
from pricelens.plans.merge_members import merge_duplicate_members
from pricelens.plans.quarantine import QUARANTINE_TABLE, QUARANTINED_SQL, ConstraintsViolatedError, load_with_quarantine
from pricelens.schema import DIMENSION_NAMES
from pricelens.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.helpers import GOLDEN, obs, raw_rows
from tests.reference_sql import assert_same_rows

RUN = dt.datetime(2025, 1, 1, 12, 0, 0)


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_quarantine_matches_its_sql(spark, sf_dir):
    assert assert_same_rows(jobs.load_with_quarantine(spark, sf_dir), QUARANTINED_SQL, sf_dir) > 0


# Made-up captures that the warehouse cannot hold.
UNUSABLE = [
    obs("2024-02-30", None, "P1", "x" * 101, "New", "None", "In Stock", 1, 1, 1),
    obs("2024-02-01", "Phone", "m" * 201, "Shopwell", "New", "s" * 100, "In Stock", 1, 1, 1),
    obs(None, None, " ", None, "", None, None, None, None, None),
]


def test_every_row_is_loaded_or_set_aside(spark):
    wh = warehouse(spark)
    aside = load_with_quarantine(raw_rows(spark, GOLDEN + UNUSABLE * 2), wh, RUN).collect()
    assert Counter(r.reasons for r in aside) == {
        "invalid_date,missing_category,label_too_long": 2,
        "label_too_long": 2,
        "invalid_date,missing_category,missing_model,missing_platform,missing_condition,missing_stock_status": 2,
    }
    assert load.stored_fact(wh).count() == len(GOLDEN)
    assert {r[0] for r in wh.table("dim_platform").select("platform_name").collect()} == {"Shopwell", "Cartly"}
    # A later run replaces both tables.
    load_with_quarantine(raw_rows(spark, GOLDEN), wh, RUN + dt.timedelta(days=1))
    assert wh.table(QUARANTINE_TABLE).count() == 0 and load.stored_fact(wh).count() == len(GOLDEN)


def test_nothing_is_published_when_a_check_fails(spark):
    wh = warehouse(spark)
    load_with_quarantine(raw_rows(spark, GOLDEN), wh, RUN)
    before = wh.current_paths()
    repeated = wh.tables(DIMENSION_NAMES)
    repeated["dim_stock_status"] = repeated["dim_stock_status"].withColumn("stock_status_key", F.lit(1).cast("bigint"))
    with pytest.raises(ConstraintsViolatedError, match="dim_stock_status.primary_key_unique"):
        load_with_quarantine(raw_rows(spark, GOLDEN + UNUSABLE), wh, RUN, existing=repeated)
    assert Warehouse(spark, wh.root).current_paths() == before


# Made-up labels: the same ones in other cases, and two that mean no event.
SPELLINGS = [
    obs("2024-03-05", "Phone", "Nova X", "Shopwell", "New", "None", "In Stock", 10, 9, 1),
    obs("2024-03-06", "Phone", "Nova X", "Shopwell", "new", "No Event", "In Stock", 10, 9, 1),
    obs("2024-01-31", "phone", "NOVA x", "SHOPWELL", "new", "Sale", "in stock", 10, 9, 1),
    obs("2024-04-01", "PHONE", "NOVA x", "shopwell", "NEW", "no event", "IN STOCK", 10, 9, 1),
    obs("2024-04-02", "Phone", "Other", "Cartly", "New", "no event", "Gone", 10, 9, 1),
]


def test_spellings_become_one_member(spark):
    wh = warehouse(spark)
    raw = raw_rows(spark, SPELLINGS)
    refresh.refresh_dimensions(cleaning.parse_snapshots(raw), wh, RUN)
    load.reload_price_fact(raw, wh, RUN)
    keys = {n: min(r[0] for r in wh.table(n).collect() if str(r[1]).lower() != "cartly") for n in ("dim_platform",)}
    got = {(r.table_name, r.member_name): r for r in merge_duplicate_members(wh, RUN).collect()}
    nova = got["dim_product", "NOVA x"]  # two rows each: the first in code-point order
    assert (nova.product_category, nova.merged_members, nova.fact_row_count) == ("Phone", 3, 4)
    assert (nova.first_seen_date, nova.last_seen_date) == (dt.date(2024, 1, 31), dt.date(2024, 4, 1))
    shop = got["dim_platform", "Shopwell"]
    assert (shop.merged_members, shop.fact_row_count, shop.member_key) == (3, 4, keys["dim_platform"])
    assert got["dim_condition", "New"].merged_members == 3 and got["dim_condition", "New"].fact_row_count == 5
    assert (got["dim_sale_event", "no event"].merged_members, got["dim_sale_event", "no event"].fact_row_count) == (3, 4)
    ages = {(r.date_key, r.product_age_month) for r in load.stored_fact(wh).collect()}
    assert (dt.date(2024, 3, 5), 2) in ages and (dt.date(2024, 4, 1), 3) in ages
    again = {(r.table_name, r.member_name): r for r in merge_duplicate_members(wh, RUN).collect()}
    assert all(r.merged_members == 1 for r in again.values())
    assert {k: (r.member_key, r.fact_row_count) for k, r in again.items()} == {k: (r.member_key, r.fact_row_count) for k, r in got.items()}


def test_merge_keeps_every_fact_row(spark):
    folder = data_dir("sf0.001")
    rows = jobs.merge_duplicate_members(spark, folder).collect()
    totals = Counter()
    for r in rows:
        totals[r.table_name] += r.fact_row_count
    expected = jobs.fact.loadable(jobs.snap(spark, folder)).count()
    assert set(totals.values()) == {expected} and len(totals) == 5
    assert any(r.merged_members > 1 for r in rows)
    names = [(r.table_name, (r.product_category or "").lower(), r.member_name.lower()) for r in rows]
    assert len(names) == len(set(names))


def test_replaced_and_abandoned_copies_are_removed(spark):
    wh, raw = warehouse(spark), raw_rows(spark, GOLDEN)
    load.warehouse_etl_run(raw, wh, RUN)
    other = Warehouse(spark, wh.root)
    other.write(wh.table("dim_platform"), "dim_platform", "other")
    load.reload_price_fact(raw, wh, RUN)
    with pytest.raises(drills.RunStopped):
        refresh.refresh_dimensions(cleaning.parse_snapshots(raw), wh, RUN, on_written=drills._stopper(2))
    removed = wh.remove_superseded()
    assert len(removed) == 3 and not any(os.path.exists(p) for p in removed)
    assert wh.remove_superseded() == []
    # What another writer left is not touched.
    assert wh.stored("dim_platform").count() == 2 * wh.table("dim_platform").count()
    assert wh.stored(load.FACT_TABLE).count() == wh.table(load.FACT_TABLE).count() == len(GOLDEN)
    load.reload_price_fact(raw, wh, RUN)
    assert load.stored_fact(wh).count() == len(GOLDEN)


def test_storage_holds_only_what_readers_see(spark):
    rows = jobs.remove_superseded_versions(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 7 and all(r.row_count == r.stored_row_count > 0 for r in rows)


def test_changes_of_a_late_batch_match_their_sql(spark, sf_dir):
    assert assert_same_rows(jobs.late_batch_change_report(spark, sf_dir), LATE_BATCH_CHANGES_SQL, sf_dir) > 0


def test_an_unchanged_warehouse_has_no_changes(spark):
    wh = warehouse(spark)
    load.warehouse_etl_run(raw_rows(spark, GOLDEN), wh, RUN)
    state = wh.tables((*DIMENSION_NAMES, load.FACT_TABLE))
    assert warehouse_changes(state, state).count() == 0
