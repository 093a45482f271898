"""Restart drills: stop a warehouse run midway on purpose, check that readers
still see the last published state, restart, and return what the restarted
run published.

They exercise the all-or-nothing publishing of
:class:`~pricelens.sources.warehouse.Warehouse` on a real warehouse folder,
which is how an operator verifies that a crashed refresh or load needs no
manual cleanup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pricelens.operators import checks
from pricelens.plans import load
from pricelens.plans.refresh import refresh_dimensions
from pricelens.schema import DIMENSION_NAMES
from pricelens.sources.warehouse import Warehouse, version_of


class RunStopped(RuntimeError):
    """Raised by a drill to stop a run after it has begun writing."""


class DrillFailed(AssertionError):
    """Readers saw a partly published state while a run was stopped."""


def _published(warehouse: Warehouse) -> dict[str, str]:
    """What a new reader of the warehouse sees now (read from storage)."""
    return Warehouse(warehouse.spark, warehouse.root).current_paths()


def _stopper(after: int):
    seen = []

    def on_written(name: str, path: str) -> None:
        seen.append(name)
        if len(seen) >= after:
            raise RunStopped(f"run stopped after writing {', '.join(seen)}")

    return on_written


def refresh_restart(
    snap: DataFrame,
    warehouse: Warehouse,
    run_ts: dt.datetime,
    stop_after: int = 3,
) -> DataFrame:
    """Stop a dimension refresh after ``stop_after`` of its six tables are written,
    check that the published dimensions did not change, then run it again with
    the same input and timestamp. Returns the refreshed dimensions' row counts."""
    before = {n: p for n, p in _published(warehouse).items() if n in DIMENSION_NAMES}
    try:
        refresh_dimensions(snap, warehouse, run_ts, on_written=_stopper(stop_after))
    except RunStopped:
        pass
    after = {n: p for n, p in _published(warehouse).items() if n in DIMENSION_NAMES}
    if after != before:
        raise DrillFailed("a stopped refresh changed the published dimensions")
    dims = refresh_dimensions(snap, warehouse, run_ts)
    return checks.dimension_row_counts(dims)


def fact_reload_restart(
    raw: DataFrame, warehouse: Warehouse, run_ts: dt.datetime, snap: DataFrame | None = None
) -> DataFrame:
    """Stop a fact reload after its files are written but before they are
    published, check that the current fact did not change, then reload again.
    Returns the raw and stored row counts of the restarted load. ``snap`` is as for
    :func:`~pricelens.plans.load.reload_price_fact`."""
    before = _published(warehouse).get(load.FACT_TABLE)
    try:
        load.reload_price_fact(raw, warehouse, run_ts, on_written=_stopper(1), snap=snap)
    except RunStopped:
        pass
    if _published(warehouse).get(load.FACT_TABLE) != before:
        raise DrillFailed("a stopped reload changed the published fact")
    return load.reload_price_fact(raw, warehouse, run_ts, snap=snap)


def publish_state(warehouse: Warehouse, dims: dict[str, DataFrame], run_ts: dt.datetime) -> None:
    """Publish given dimension tables as the warehouse's current state."""
    warehouse.publish(dims, version_of(run_ts), run_ts)
