import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.operators import checks, cleaning
from pricelens.operators.dimensions import NoValidDateError
from pricelens.plans import drills, jobs, load, refresh
from pricelens.schema import DIMENSION_NAMES
from pricelens.sources import snapshots, warehouse
from pricelens.sources.warehouse import Warehouse
from tests.conftest import data_dir

RUN = dt.datetime(2025, 1, 1, 12, 0, 0)


def fresh_root():
    return tempfile.mkdtemp(prefix="pricelens-wh-")


def raw(spark, name="price_observations"):
    return snapshots.read_snapshots(spark, snapshots.snapshots_path(data_dir("sf0.001"), name))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_source_is_named(spark):
    with pytest.raises(snapshots.SourceNotFoundError, match="nowhere.parquet"):
        snapshots.read_snapshots(spark, "/nonexistent/nowhere.parquet")


def test_raw_schema_is_declared_text(spark):
    df = raw(spark)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 14
    assert df.count() == 4400


def test_cluster_sessions_need_a_shared_folder():
    class Cluster:  # made up: what the check reads of a session
        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda name, default: default)

    with pytest.raises(warehouse.SharedFolderRequiredError):
        warehouse.shared_folder(Cluster)


def test_files_follow_the_data_and_not_the_tasks(spark):
    wh = Warehouse(spark, fresh_root())
    load.stage_snapshots(raw(spark).repartition(8), wh, RUN)
    folder = wh.current_paths()[load.SNAPSHOT_TABLE]
    files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    months = [d for d in os.listdir(folder) if d.startswith("snapshot_month=")]
    assert len(files) == len(months)


def test_save_dimension_round_trip(spark):
    prior = spark.read.parquet(os.path.join(data_dir("sf0.001"), "dim_platform_prior.parquet"))
    root = fresh_root()
    first = warehouse.save_dimension(prior, root, "dim_platform", RUN)
    second = warehouse.save_dimension(prior, root, "dim_platform", RUN)
    assert rows(first) == rows(prior) == rows(second)
    assert rows(Warehouse(spark, root).table("dim_platform")) == rows(prior)


def _prior(spark):
    return {n: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{n}_prior.parquet")) for n in DIMENSION_NAMES}


def test_refresh_is_idempotent_and_keeps_keys(spark):
    wh = Warehouse(spark, fresh_root())
    snap = cleaning.parse_snapshots(raw(spark))
    prior = _prior(spark)
    first = refresh.refresh_dimensions(snap, wh, RUN, existing=prior)
    first_rows = {n: rows(df) for n, df in first.items()}
    # A later run: a stamp renewed without a change would show.
    second = refresh.refresh_dimensions(snap, wh, RUN + dt.timedelta(days=1))
    assert {n: rows(df) for n, df in second.items()} == first_rows
    # Every prior member survives with its key.
    for name, df in prior.items():
        key = df.columns[0]
        kept = df.select(key).join(first[name].select(key), key, "left_anti").count()
        assert kept == 0, name


def test_stopped_refresh_publishes_nothing_and_restart_equals_one_run(spark):
    snap = cleaning.parse_snapshots(raw(spark))
    clean = Warehouse(spark, fresh_root())
    drills.publish_state(clean, _prior(spark), RUN - dt.timedelta(seconds=1))
    expected = {n: rows(df) for n, df in refresh.refresh_dimensions(snap, clean, RUN).items()}

    wh = Warehouse(spark, fresh_root())
    drills.publish_state(wh, _prior(spark), RUN - dt.timedelta(seconds=1))
    before = Warehouse(spark, wh.root).current_paths()
    with pytest.raises(drills.RunStopped):
        refresh.refresh_dimensions(snap, wh, RUN, on_written=drills._stopper(4))
    assert Warehouse(spark, wh.root).current_paths() == before
    counts = rows(drills.refresh_restart(snap, wh, RUN, stop_after=2))
    assert {n: rows(wh.table(n)) for n in DIMENSION_NAMES} == expected
    assert counts == sorted((n, len(r)) for n, r in expected.items())


def test_failed_refresh_without_dates_keeps_previous_state(spark):
    wh = Warehouse(spark, fresh_root())
    drills.publish_state(wh, _prior(spark), RUN)
    before = Warehouse(spark, wh.root).current_paths()
    bad = cleaning.parse_snapshots(raw(spark)).withColumn("snapshot_date", F.lit(None).cast("date"))
    with pytest.raises(NoValidDateError):
        refresh.refresh_dimensions(bad, wh, RUN + dt.timedelta(seconds=1))
    assert Warehouse(spark, wh.root).current_paths() == before


def test_reload_replaces_the_fact_and_reconciles(spark):
    wh = Warehouse(spark, fresh_root())
    r = raw(spark)
    refresh.refresh_dimensions(cleaning.parse_snapshots(r), wh, RUN, existing=_prior(spark))
    first = load.reload_price_fact(r, wh, RUN).first()
    second = drills.fact_reload_restart(r, wh, RUN + dt.timedelta(seconds=5)).first()
    assert tuple(first) == tuple(second)
    stored = wh.table(load.FACT_TABLE)
    assert stored.count() == first.fact_row_count
    assert stored.select("price_snapshot_key").distinct().count() == first.fact_row_count
    assert stored.select("loaded_at").distinct().count() == 1
    assert first.raw_row_count == r.count() >= first.fact_row_count
    audit = {(a.table_name, a.rule): a.violation_count
             for a in checks.audit_constraints(wh.tables(DIMENSION_NAMES), stored).collect()}
    assert audit[("fact_price_snapshot", "primary_key_unique")] == 0
    assert all(v == 0 for (t, rule), v in audit.items() if rule.startswith("fk_"))


def test_late_batch_moves_first_seen_earlier_and_ages_follow(spark):
    wh = Warehouse(spark, fresh_root())
    r1, r2 = raw(spark), raw(spark, "price_observations_late")
    refresh.refresh_dimensions(cleaning.parse_snapshots(r1), wh, RUN, existing=_prior(spark))
    before = {(x.product_category, x.model_name): x for x in wh.table("dim_product").collect()}
    refresh.refresh_dimensions(cleaning.parse_snapshots(r2), wh, RUN + dt.timedelta(seconds=1))
    after = {(x.product_category, x.model_name): x for x in wh.table("dim_product").collect()}
    assert all(after[k].product_key == v.product_key for k, v in before.items())
    assert len({x.product_key for x in after.values()}) == len(after)
    moved = [k for k, v in before.items() if v.first_seen_date and after[k].first_seen_date < v.first_seen_date]
    assert moved, "pre-launch rows should move some first-seen dates earlier"
    # The seen dates equal one refresh over both batches together.
    one = Warehouse(spark, fresh_root())
    refresh.refresh_dimensions(cleaning.parse_snapshots(r1.unionByName(r2)), one, RUN, existing=_prior(spark))
    together = {(x.product_category, x.model_name): (x.first_seen_date, x.last_seen_date) for x in one.table("dim_product").collect()}
    assert together == {k: (v.first_seen_date, v.last_seen_date) for k, v in after.items()}
    load.reload_price_fact(r1.unionByName(r2), wh, RUN + dt.timedelta(seconds=1))
    fact_rows = load.stored_fact(wh)
    first_seen = wh.table("dim_product").select("product_key", "first_seen_date")
    ages = fact_rows.join(first_seen, "product_key").select(
        (F.col("product_age_month") == 12 * (F.year("date_key") - F.year("first_seen_date"))
         + F.month("date_key") - F.month("first_seen_date")).alias("ok"))
    assert ages.filter(~F.col("ok")).count() == 0


def test_etl_from_empty_starts_keys_at_one(spark):
    wh = Warehouse(spark, fresh_root())
    counts = {x.table_name: x.row_count for x in load.warehouse_etl_run(raw(spark), wh, RUN).collect()}
    assert set(counts) == {*DIMENSION_NAMES, "fact_price_snapshot"}
    for name in DIMENSION_NAMES[1:]:
        key = wh.table(name).columns[0]
        got = sorted(x[0] for x in wh.table(name).select(key).collect())
        assert got == list(range(1, counts[name] + 1)), name


def test_staged_snapshots_equal_parsed_rows(spark):
    wh = Warehouse(spark, fresh_root())
    r = raw(spark)
    stored = load.stage_snapshots(r, wh, RUN)
    assert stored.columns == cleaning.parse_snapshots(r).columns
    from collections import Counter

    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, cleaning.parse_snapshots(r).collect()))
    plan = load.staged_snapshots(wh).filter(F.col("platform") == "Northmart")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(platform), EqualTo(platform,Northmart)]" in plan


def test_csv_source_reads_text_exactly(spark):
    folder = fresh_root()
    path = os.path.join(folder, "obs.csv")
    with open(path, "w") as fh:
        # Two made-up captures, one padded and one with blanks.
        fh.write(",".join(snapshots.RAW_SCHEMA.fieldNames()) + "\n")
        fh.write('" 2024-01-05 ",Phone,P1," Shopwell ",New,None,In Stock,1000,950,83000,78850,5,4.5,120\n')
        fh.write('2024-01-06,,P1,,New,,,n/a,,,,,,\n')
    df = snapshots.read_snapshots(spark, path, format="csv")
    got = df.collect()
    assert len(got) == 2 and got[0].Date == " 2024-01-05 " and got[0].Platform == " Shopwell "
    snap = cleaning.parse_snapshots(df).collect()
    assert snap[0].platform == "Shopwell" and snap[1].sale_event == "None" and snap[1].launch_price_usd is None


def test_command_line_lists_jobs():
    from pricelens.__main__ import available_jobs

    names = available_jobs()
    assert "controlled_event_lift" in names and "refresh_dimensions" in names and "snap" not in names


def test_refresh_and_both_loads_parse_the_text_once(spark, monkeypatch):
    calls, parse = [], cleaning.parse_snapshots
    monkeypatch.setattr(cleaning, "parse_snapshots", lambda *a, **k: calls.append(1) or parse(*a, **k))
    assert jobs.fact_reload_restart_after_failure(spark, data_dir("sf0.001")).count() > 0
    assert len(calls) == 1
