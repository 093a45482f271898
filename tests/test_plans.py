"""Plan properties: no Python in any plan, pruned scans, no shuffle of the fact,
and the size-checked lookup's shuffle path."""

import datetime as dt
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens.functions import joins
from pricelens.plans import jobs, load, refresh
from pricelens.schema import DIMENSION_NAMES
from pricelens.sources.warehouse import Warehouse
from tests.conftest import data_dir

RUN = dt.datetime(2025, 1, 1)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = [
    "dataset_profile", "top_discounted_models", "event_discount_stockout", "platform_comparison",
    "monthly_price_trend", "time_to_markdown", "controlled_event_lift", "market_overview",
    "stock_availability", "lift_by_event", "event_effectiveness_summary", "lifecycle_price_index",
    "rolling_discount", "product_lifecycle", "markdown_summary",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.event_coverage(spark, data_dir("sf0.001"))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().treeString()))
    assert schemas == {"Sale_Event:string"}


def test_fact_load_over_stored_dimensions_does_not_shuffle(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="plan-"))
    s = jobs.snap(spark, data_dir("sf0.001"))
    refresh.refresh_dimensions(s, wh, RUN, existing={})
    dims = wh.tables(DIMENSION_NAMES)
    plan = plan_of(load.stamped_fact(s, dims, RUN))
    assert plan.count("BroadcastHashJoin") == 5
    assert not re.search(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)", plan)


def test_skew_aware_lookup_equals_broadcast_lookup(spark):
    # A hot key holding most rows, a cold one, a key without a match and NULLs.
    facts = spark.range(3000).select(
        F.when(F.col("id") < 2000, "hot")
        .when(F.col("id") < 2900, "cold")
        .when(F.col("id") < 2950, "none")
        .alias("k"),
        F.col("id"),
    )
    dim = spark.createDataFrame([("hot", 1), ("cold", 2), ("spare", 3)], "k string, v int")
    assert joins.hot_keys(facts, ["k"], share=0.5, fraction=0.5) == [("hot",)]
    for how in ("inner", "left"):
        expected = Counter(map(tuple, joins.lookup(facts, dim, ["k"], how=how).select("k", "id", "v").collect()))
        shuffled = joins.lookup(facts, dim, ["k"], max_broadcast_rows=0, salts=8, how=how,
                                hot_share=0.3, sample_fraction=0.5)
        assert "_lookup_salt" in plan_of(shuffled)
        assert Counter(map(tuple, shuffled.select("k", "id", "v").collect())) == expected
    assert sum(expected.values()) == 3000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_keeps_every_row_when_inputs_are_evaluated_again(spark, how):
    """The order of the facts changes between evaluations, as after a shuffle on a cluster,
    and no exchange is shared between the two sides."""
    facts = spark.range(40_000, numPartitions=8).select((F.col("id") % 7).alias("k"), "id").orderBy(F.rand())
    dim = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for limit in ({"max_broadcast_rows": 0}, {"max_broadcast_bytes": 10}):
            joined = joins.lookup(facts, dim, ["k"], how=how, salts=16, hot_share=0.14, sample_fraction=0.01, **limit)
            assert joined.filter("v = 2 * k").select("id").distinct().count() == 40_000 == joined.count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_jobs_leave_no_cached_tables(spark):
    jobs.star_price_snapshot(spark, data_dir("sf0.001")).count()
    jobs.product_lifecycle(spark, data_dir("sf0.001")).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
