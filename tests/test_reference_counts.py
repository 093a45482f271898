"""Cleaning, seen dates and warehouse row counts against their reference SQL."""

import pytest

from pricelens.operators import checks, cleaning, dimensions
from pricelens.plans import jobs, load, refresh
from pricelens.sources import warehouse
from tests.reference_sql import assert_same_rows

CASES = {
    "read_snapshots": cleaning.READ_SNAPSHOTS_SQL,
    "clean_labels": cleaning.CLEAN_LABELS_SQL,
    "default_sale_event": cleaning.DEFAULT_SALE_EVENT_SQL,
    "parse_snapshots": cleaning.PARSE_SNAPSHOTS_SQL,
    "product_seen_dates": dimensions.PRODUCT_SEEN_DATES_SQL,
    "dimension_row_counts": checks.DIMENSION_ROW_COUNTS_SQL,
    "reconcile_row_counts": checks.RECONCILE_ROW_COUNTS_SQL,
    "refresh_dimensions": refresh.REFRESH_DIMENSIONS_SQL,
    "reload_price_fact": load.RELOAD_PRICE_FACT_SQL,
    "warehouse_etl_run": load.WAREHOUSE_ETL_RUN_SQL,
    "stage_snapshots": load.STAGE_SNAPSHOTS_SQL,
    "audit_constraints": checks.AUDIT_CONSTRAINTS_SQL,
    "save_dimension": warehouse.SAVE_DIMENSION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert assert_same_rows(df, CASES[name], sf_dir) > 0
