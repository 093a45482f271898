import pytest

from pricelens.operators import fact, lifecycle, market
from pricelens.plans import jobs
from tests.conftest import data_dir
from tests.reference_sql import assert_same_rows

CASES = {
    "dataset_profile": market.DATASET_PROFILE_SQL,
    "top_discounted_models": market.TOP_DISCOUNTED_MODELS_SQL,
    "top_discounted_models_min_observations": market.TOP_DISCOUNTED_MODELS_MIN_OBSERVATIONS_SQL,
    "platform_comparison": market.PLATFORM_COMPARISON_SQL,
    "platform_comparison_all": market.PLATFORM_COMPARISON_ALL_SQL,
    "monthly_price_trend": market.MONTHLY_PRICE_TREND_SQL,
    "market_overview": market.MARKET_OVERVIEW_SQL,
    "stock_availability": market.STOCK_AVAILABILITY_SQL,
    "top_priced_models": market.TOP_PRICED_MODELS_SQL,
    "quarterly_seasonality": market.QUARTERLY_SEASONALITY_SQL,
    "time_to_markdown": lifecycle.TIME_TO_MARKDOWN_SQL,
    "median_time_to_markdown": lifecycle.MEDIAN_TIME_TO_MARKDOWN_SQL,
    "markdown_summary": lifecycle.MARKDOWN_SUMMARY_SQL,
    "discount_by_age_bucket": lifecycle.DISCOUNT_BY_AGE_BUCKET_SQL,
    "price_by_age_band": lifecycle.PRICE_BY_AGE_BAND_SQL,
    "lifecycle_price_index": lifecycle.LIFECYCLE_PRICE_INDEX_SQL,
    "lifecycle_price_index_age0": lifecycle.LIFECYCLE_PRICE_INDEX_AGE0_SQL,
    "rolling_discount": lifecycle.ROLLING_DISCOUNT_SQL,
    "price_erosion_gap": lifecycle.PRICE_EROSION_GAP_SQL,
    "category_retention_at_age": lifecycle.CATEGORY_RETENTION_AT_AGE_SQL,
    "dropped_rows_by_reason": fact.DROPPED_ROWS_BY_REASON_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert assert_same_rows(df, CASES[name], sf_dir) > 0


def test_product_lifecycle_matches_reference_sql(spark, sf_dir):
    df = jobs.product_lifecycle(spark, sf_dir).drop("product_key")
    assert assert_same_rows(df, lifecycle.PRODUCT_LIFECYCLE_SQL, sf_dir) > 0


def test_star_matches_reference_sql(spark, sf_dir):
    df = jobs.star_price_snapshot(spark, sf_dir)
    assert assert_same_rows(df, fact.STAR_PRICE_SNAPSHOT_SQL, sf_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "controlled_event_lift",
        "time_to_markdown",
        "monthly_price_trend",
        "top_discounted_models",
        "platform_comparison_all",
    ],
)
def test_results_do_not_depend_on_partitioning(spark, name):
    from collections import Counter

    from pricelens.operators import events

    operator = {
        "controlled_event_lift": events.controlled_event_lift,
        "time_to_markdown": lifecycle.time_to_markdown,
        "monthly_price_trend": market.monthly_price_trend,
        "top_discounted_models": market.top_discounted_models,
        "platform_comparison_all": market.platform_comparison_all,
    }[name]
    s = jobs.snap(spark, data_dir("sf0.001"))
    one = Counter(map(tuple, operator(s).collect()))
    for parts in (1, 7, 23):
        assert Counter(map(tuple, operator(s.repartition(parts)).collect())) == one
