"""Streaming jobs against their batch equivalents, over snapshot files that arrive
newest-dates-first, with a restart midway."""

import datetime as dt
import os
import tempfile
import time
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pricelens.operators import cleaning, events, fact, lifecycle
from pricelens.plans import jobs, refresh
from pricelens.sources import snapshots
from pricelens.streaming import dimension_refresh, fact_load, members, rollups, unique_rows
from pricelens.streaming.source import raw_stream, run_available, snapshot_stream
from tests.conftest import data_dir


def _write_parts(folder, parts):
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(part, path)
        stamp = time.time() - 1000 + 10 * i
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def arrivals():
    """Three files of one table: late dates first, then middle, then early and undated."""
    table = pq.read_table(snapshots.snapshots_path(data_dir("sf0.001")))
    year = pc.utf8_slice_codeunits(pc.utf8_trim(table["Date"], " "), 0, 4)
    late = pc.greater_equal(year, "2025")
    middle = pc.and_(pc.greater_equal(year, "2023"), pc.less(year, "2025"))
    early = pc.invert(pc.or_(pc.fill_null(late, False), pc.fill_null(middle, False)))
    parts = [table.filter(pc.fill_null(late, False)), table.filter(pc.fill_null(middle, False)), table.filter(early)]
    assert sum(p.num_rows for p in parts) == table.num_rows
    return table, parts


def _run(spark, start, parts, restart_after=2, read=snapshot_stream):
    """Feed the first files, stop, add the rest and restart from the checkpoint."""
    src = tempfile.mkdtemp(prefix="arrivals-")
    root = tempfile.mkdtemp(prefix="stream-")
    _write_parts(src, parts[:restart_after])
    for round_ in (0, 1):
        if round_ == 1:
            for i, part in enumerate(parts[restart_after:], start=restart_after):
                path = os.path.join(src, f"part-{i:02d}.parquet")
                pq.write_table(part, path)
        stream = read(spark, src, "part-*.parquet", files_per_batch=1)
        run_available(start(stream, f"{root}/tables", f"{root}/checkpoint", available_now=True))
    return f"{root}/tables"


def _batch_snap(spark, table):
    return cleaning.parse_snapshots(spark.createDataFrame(table.to_pandas()))


def _labelled(rows, dimension):
    """Fact rows with all labels instead of keys, which are open."""
    for name in ("dim_product", "dim_platform", "dim_condition", "dim_sale_event", "dim_stock_status"):
        dim = dimension(name)
        key = dim.columns[0]
        labels = [c for c in dim.columns if c in ("product_category", "model_name") or c == f"{name[4:]}_name"]
        rows = rows.join(dim.select(key, *labels), key).drop(key)
    return rows.select(*sorted(rows.columns))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_fact_stream_equals_batch_fact(spark, arrivals):
    table, parts = arrivals
    tables = _run(spark, fact_load.start_fact_load, parts)
    streamed = fact_load.read_fact(spark, tables)
    snap = cleaning.parse_snapshots(snapshots.read_snapshots(spark, snapshots.snapshots_path(data_dir("sf0.001"))))
    batch_dims = refresh.build_dimensions(snap, {}, dt.datetime(2025, 1, 1))
    batch = fact.fact_price_snapshot(snap, batch_dims)
    assert _bag(_labelled(streamed, lambda n: fact_load.read_dimension(spark, tables, n))) == _bag(_labelled(batch, batch_dims.get))


def test_label_members_get_one_key_each(spark, arrivals):
    table, parts = arrivals
    late = pq.read_table(snapshots.snapshots_path(data_dir("sf0.001"), "price_observations_late"))
    tables = _run(spark, members.start_label_members, [late, *parts], restart_after=2)
    got = members.read_label_members(spark, tables).collect()
    pairs = [(r.dimension, r.member_name) for r in got]
    assert len(pairs) == len(set(pairs))
    per_dim = {}
    for r in got:
        per_dim.setdefault(r.dimension, []).append(r.member_key)
    assert all(len(v) == len(set(v)) for v in per_dim.values())
    snap = cleaning.parse_snapshots(spark.createDataFrame(table.to_pandas())).unionByName(
        cleaning.parse_snapshots(spark.createDataFrame(late.to_pandas())))
    expected = set()
    for dim, col in members.LABEL_COLUMNS.items():
        expected |= {(dim, r[0]) for r in snap.select(col).distinct().collect() if r[0] is not None}
    assert set(pairs) == expected


def test_rollup_stream_equals_batch_lifecycle(spark, arrivals):
    table, parts = arrivals
    tables = _run(spark, rollups.start_lifecycle_rollup, parts)
    streamed = rollups.read_lifecycle_rollup(spark, tables).drop("product_key")
    snap = _batch_snap(spark, table)
    batch = lifecycle.product_lifecycle(snap, refresh.build_dimensions(snap, {}, dt.datetime(2025, 1, 1))["dim_product"])
    assert _bag(streamed) == _bag(batch.drop("product_key"))


def test_lift_stream_equals_batch_lift(spark, arrivals):
    table, parts = arrivals
    # Baselines and events of the same cells land in different files here.
    tables = _run(spark, rollups.start_event_lift, parts[::-1])
    streamed = rollups.read_event_lift(spark, tables)
    assert _bag(streamed) == _bag(events.controlled_event_lift(_batch_snap(spark, table)))


def test_compacted_rollup_equals_batch_lifecycle(spark, arrivals):
    table, parts = arrivals
    # Six files: each arrival split in two, so batches 2 and 4 also compact.
    halves = [p.slice(0, p.num_rows // 2) for p in parts] + [p.slice(p.num_rows // 2) for p in parts]
    tables = _run(spark, lambda *a, **k: rollups._start_totals(
        a[0], rollups.lifecycle_totals, list(lifecycle.LIFECYCLE_KEYS), *a[1:], **k, compact_every=2),
        halves, restart_after=3)
    assert rollups.BatchLog(spark, tables).parts(rollups.COMPACTED)
    streamed = rollups.read_lifecycle_rollup(spark, tables).drop("product_key")
    snap = _batch_snap(spark, table)
    batch = lifecycle.product_lifecycle(snap, refresh.build_dimensions(snap, {}, dt.datetime(2025, 1, 1))["dim_product"])
    assert _bag(streamed) == _bag(batch.drop("product_key"))


def test_compacted_fact_stream_equals_batch_fact(spark, arrivals):
    table, parts = arrivals
    # Six files, newest dates first, compacting every second batch; the
    # restart falls between two compactions.
    halves = [p.slice(0, p.num_rows // 2) for p in parts] + [p.slice(p.num_rows // 2) for p in parts]
    halves = [halves[i] for i in (0, 3, 1, 4, 2, 5)]
    tables = _run(spark, lambda *a, **k: fact_load.start_fact_load(*a, **k, compact_every=2), halves, restart_after=3)
    assert fact_load.BatchLog(spark, tables).parts(fact_load.COMPACTED)
    streamed = fact_load.read_fact(spark, tables)
    snap = _batch_snap(spark, table)
    batch_dims = refresh.build_dimensions(snap, {}, dt.datetime(2025, 1, 1))
    batch = fact.fact_price_snapshot(snap, batch_dims)
    assert _bag(_labelled(streamed, lambda n: fact_load.read_dimension(spark, tables, n))) == _bag(_labelled(batch, batch_dims.get))


def test_empty_and_undated_batches_are_absorbed(spark):
    from pricelens.streaming.batch_log import BatchLog
    from tests.helpers import GOLDEN, obs, raw_rows

    root = tempfile.mkdtemp(prefix="stream-empty-")
    log = BatchLog(spark, root)
    empty = cleaning.parse_snapshots(raw_rows(spark, GOLDEN).limit(0))
    # A made-up capture whose date is unusable: labels count, the calendar does not.
    undated = cleaning.parse_snapshots(raw_rows(spark, [obs("2025", "Phone", "P9", "Shopwell", "New", None, "In Stock", 1, 1, 1)]))
    fact_load.process_batch(log, empty, 0)
    fact_load.process_batch(log, undated, 1)
    fact_load.process_batch(log, cleaning.parse_snapshots(raw_rows(spark, GOLDEN)), 2)
    assert fact_load.read_fact(spark, root).count() == len(GOLDEN)
    platforms = {r.platform_name for r in fact_load.read_dimension(spark, root, "dim_platform").collect()}
    assert platforms == {"Shopwell", "Cartly"}
    assert fact_load.read_dimension(spark, root, "dim_date").count() == 336


def test_tables_stored_as_folders_are_streamed_whole(spark, arrivals):
    table, parts = arrivals
    folder = tempfile.mkdtemp(prefix="folder-")
    os.mkdir(f"{folder}/price_observations.parquet")
    _write_parts(f"{folder}/price_observations.parquet", parts)
    snap = _batch_snap(spark, table)
    streamed = jobs.stream_controlled_event_lift(spark, folder)
    assert _bag(streamed) == _bag(events.controlled_event_lift(snap))
    assert jobs.stream_fact_load(spark, folder).count() == fact.loadable(snap).count()
    labels = {r.member_name for r in jobs.stream_label_members(spark, folder).collect() if r.dimension == "platform"}
    assert labels == {r[0] for r in snap.select("platform").distinct().collect()} - {None}


def test_tables_stored_as_single_files_are_streamed(spark):
    folder = data_dir("sf0.001")
    snap = jobs.snap(spark, folder)
    assert _bag(jobs.stream_controlled_event_lift(spark, folder)) == _bag(events.controlled_event_lift(snap))
    assert jobs.stream_fact_load(spark, folder).count() == fact.loadable(snap).count()
    assert jobs.stream_daily_discount_rollup(spark, folder).count() == jobs.product_lifecycle(spark, folder).count()


def test_dimension_stream_equals_one_refresh(spark, arrivals):
    table, parts = arrivals
    prior = jobs._prior_dimensions(spark, data_dir("sf0.001"))
    # The first and last years come first, so that the calendar has a gap to close.
    order = [parts[0], parts[2], parts[1]]
    tables = _run(spark, lambda *a, **k: dimension_refresh.start_dimension_refresh(*a, **k, published=prior), order)
    streamed = dimension_refresh.read_dimensions(spark, tables)
    batch = refresh.build_dimensions(_batch_snap(spark, table), prior, dt.datetime(2025, 1, 1))
    got, want = (dimension_refresh.dimension_members(d) for d in (streamed, batch))
    assert _bag(got.drop("member_key")) == _bag(want.drop("member_key"))
    for name, published in prior.items():
        key = published.columns[0]
        keys = [r[0] for r in streamed[name].select(key).collect()]
        assert len(keys) == len(set(keys))
        named = published.columns[1:3] if name == "dim_product" else published.columns[1:2]
        kept = published.select(key, *named).join(streamed[name], [key, *named], "left_semi").count()
        assert kept == published.count(), name


def test_calendar_closes_gaps_between_batches(spark):
    from pricelens.streaming.batch_log import BatchLog
    from tests.helpers import obs, raw_rows

    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-gap-"))
    # Made-up captures two years apart, then one without a date.
    for i, day in enumerate(["2024-12-30", "2022-12-30", None]):
        row = obs(day, "Phone", f"P{i}", "Shopwell", "New", None, "In Stock", 1, 1, 1)
        dimension_refresh.refresh_batch(log, cleaning.parse_snapshots(raw_rows(spark, [row])), i, {}, dt.datetime(2025, 1, 1))
    assert dimension_refresh.read_dimensions(spark, log.warehouse.root)["dim_date"].count() == 2 + 365 + 366


def test_repeated_deliveries_are_kept_once(spark, arrivals):
    table, parts = arrivals
    tables = _run(spark, unique_rows.start_unique_rows, [parts[0], parts[1], parts[0], parts[2], parts[1]], read=raw_stream)
    kept = unique_rows.read_unique_rows(spark, tables)
    assert _bag(kept) == Counter(set(map(tuple, zip(*(c.to_pylist() for c in table.columns)))))


@pytest.mark.parametrize("job", [
    "stream_dimension_refresh",
    "stream_label_members",
    "stream_unique_snapshots",
    "stream_fact_load",
    "stream_daily_discount_rollup",
    "stream_controlled_event_lift",
])
def test_small_files_share_a_micro_batch(spark, arrivals, monkeypatch, job):
    folder, root = tempfile.mkdtemp(prefix="small-files-"), tempfile.mkdtemp(prefix="stream-")
    os.mkdir(f"{folder}/price_observations.parquet")
    _write_parts(f"{folder}/price_observations.parquet", arrivals[1])
    for name, published in jobs._prior_dimensions(spark, data_dir("sf0.001")).items():
        published.write.parquet(f"{folder}/{name}_prior.parquet")
    monkeypatch.setattr(jobs, "workspace", lambda *_: root)
    assert getattr(jobs, job)(spark, folder).count() > 0
    assert len(fact_load.BatchLog(spark, f"{root}/tables").warehouse.commits()) == 1
