from pricelens.operators import events
from pricelens.plans import jobs
from tests.reference_sql import assert_same_rows

import pytest

CASES = {
    "event_discount_stockout": events.EVENT_DISCOUNT_STOCKOUT_SQL,
    "controlled_event_lift": events.CONTROLLED_EVENT_LIFT_SQL,
    "mean_controlled_lift": events.MEAN_CONTROLLED_LIFT_SQL,
    "matched_lift_by_category": events.MATCHED_LIFT_BY_CATEGORY_SQL,
    "matched_lift_by_event": events.MATCHED_LIFT_BY_EVENT_SQL,
    "event_discount_lift": events.EVENT_DISCOUNT_LIFT_SQL,
    "lift_by_event": events.LIFT_BY_EVENT_SQL,
    "event_coverage": events.EVENT_COVERAGE_SQL,
    "lift_by_category": events.LIFT_BY_CATEGORY_SQL,
    "lift_by_event_platform": events.LIFT_BY_EVENT_PLATFORM_SQL,
    "event_effectiveness_summary": events.EVENT_EFFECTIVENESS_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert assert_same_rows(df, CASES[name], sf_dir) > 0
