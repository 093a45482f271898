"""Sale-event effectiveness: how much extra discount events bring.

Two readings exist. The *unmatched* ones (:func:`event_discount_lift`,
:func:`lift_by_event`, :func:`lift_by_category`, :func:`lift_by_event_platform`)
weigh every snapshot equally. The *controlled* one
(:func:`controlled_event_lift`) compares an event's mean discount with the
no-event mean of the very same model, platform, condition and month, so a
shift in product mix cannot pass for a promotion effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.rounding import mean_rounded, round_half_away, share_rounded
from pricelens.operators import duckdb_sql as q
from pricelens.schema import MEAN6, NO_EVENT

# A like-for-like cell: the same product on the same platform, in the same
# condition and calendar month.
CELL_KEYS = ("product_category", "model_name", "platform", "condition", "cell_month")


def _is_event(no_event: str):
    return F.col("sale_event") != F.lit(no_event)


def event_discount_stockout(snap: DataFrame) -> DataFrame:
    """Per (category, sale event), no-event group included: mean discount and the
    percentage of snapshots that were exactly ``'Out of Stock'``.

    Every row of the group counts in the denominator, whatever its status.
    """
    return (
        snap.groupBy("product_category", "sale_event")
        .agg(
            mean_rounded("discount_pct").alias("avg_discount_pct"),
            share_rounded(
                F.count_if(F.col("stock_status") == F.lit("Out of Stock")), F.count(F.lit(1))
            ).alias("out_of_stock_rate_pct"),
        )
        .orderBy(
            F.col("product_category").asc_nulls_first(),
            F.col("avg_discount_pct").desc(),
            F.col("out_of_stock_rate_pct").desc(),
        )
    )


EVENT_DISCOUNT_STOCKOUT_SQL = f"""{q.SNAP_CTE}
SELECT product_category, sale_event,
       {q.mean('discount_pct', 4)} AS avg_discount_pct,
       {q.share("count_if(stock_status = 'Out of Stock')", 'count(*)')} AS out_of_stock_rate_pct
FROM snap
GROUP BY product_category, sale_event
"""


def event_cells(snap: DataFrame) -> DataFrame:
    """Discount totals per like-for-like cell and sale event (no-event included).

    Rows without a discount, or with any cell part missing, cannot be matched
    and are left out before the shuffle. Sums and counts, rather than means,
    are kept so that totals of separate batches can be added up exactly.
    """
    rows = snap.filter(
        F.col("discount_pct").isNotNull()
        & F.col("snapshot_date").isNotNull()
        & F.col("product_category").isNotNull()
        & F.col("model_name").isNotNull()
        & F.col("platform").isNotNull()
        & F.col("condition").isNotNull()
    ).withColumn("cell_month", F.trunc("snapshot_date", "month"))
    return rows.groupBy(*CELL_KEYS, "sale_event").agg(
        F.sum("discount_pct").alias("discount_sum"),
        F.count("discount_pct").alias("discount_count"),
    )


def lift_from_cells(cells: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Controlled lift from cell totals (see :func:`event_cells`).

    Each event cell is matched to the no-event mean of its own cell; cells
    without a baseline drop, and one baseline may serve several events. Cell
    means carry six places; the per-(category, event) means are unweighted
    over matched cells and rounded once to two places.
    """
    cell_mean = F.try_divide(F.col("discount_sum"), F.col("discount_count")).cast(MEAN6)
    in_cell = Window.partitionBy(*CELL_KEYS)
    matched = (
        cells.withColumn("cell_mean", cell_mean)
        .withColumn(
            "baseline_mean",
            F.max(F.when(~_is_event(no_event), F.col("cell_mean"))).over(in_cell),
        )
        .filter(_is_event(no_event) & F.col("baseline_mean").isNotNull())
    )
    return (
        matched.groupBy("product_category", "sale_event")
        .agg(
            F.count(F.lit(1)).alias("matched_comparison_count"),
            F.count_distinct("model_name").alias("matched_model_count"),
            mean_rounded("cell_mean").alias("event_avg_discount_pct"),
            mean_rounded("baseline_mean").alias("baseline_avg_discount_pct"),
            mean_rounded(F.col("cell_mean") - F.col("baseline_mean")).alias(
                "controlled_event_lift_pp"
            ),
        )
        .orderBy(
            F.col("controlled_event_lift_pp").desc(),
            F.col("product_category").asc_nulls_first(),
            F.col("sale_event"),
        )
    )


def controlled_event_lift(snap: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Extra discount each (category, sale event) brings over the no-event baseline
    of the same model, platform, condition and month, in percentage points."""
    return lift_from_cells(event_cells(snap), no_event)


_CELL_MEAN_SQL = (
    "CAST(" + q.round_div(f"sum({q.as_units('discount_pct', 4)}) * 100", "count(*)")
    + " AS HUGEINT)"
)

CONTROLLED_EVENT_LIFT_SQL = f"""{q.SNAP_CTE},
base AS (
    SELECT product_category, model_name, platform, "condition",
           date_trunc('month', snapshot_date) AS cell_month, sale_event, discount_pct
    FROM snap
    WHERE discount_pct IS NOT NULL AND snapshot_date IS NOT NULL
),
cells AS (
    -- cell means in millionths (six places), rounded half away from zero
    SELECT product_category, model_name, platform, "condition", cell_month, sale_event,
           {_CELL_MEAN_SQL} AS mean_units
    FROM base
    GROUP BY ALL
),
matched AS (
    SELECT e.product_category, e.sale_event, e.model_name,
           e.mean_units AS event_units, b.mean_units AS baseline_units
    FROM cells e
    JOIN cells b
      ON e.product_category = b.product_category AND e.model_name = b.model_name
     AND e.platform = b.platform AND e."condition" = b."condition"
     AND e.cell_month = b.cell_month
    WHERE e.sale_event <> 'None' AND b.sale_event = 'None'
)
SELECT product_category, sale_event,
       count(*) AS matched_comparison_count,
       count(DISTINCT model_name) AS matched_model_count,
       {q.scaled(q.round_div('sum(event_units)', 'count(*) * 10000'), 2)} AS event_avg_discount_pct,
       {q.scaled(q.round_div('sum(baseline_units)', 'count(*) * 10000'), 2)} AS baseline_avg_discount_pct,
       {q.scaled(q.round_div('sum(event_units - baseline_units)', 'count(*) * 10000'), 2)}
           AS controlled_event_lift_pp
FROM matched
GROUP BY product_category, sale_event
"""


def mean_controlled_lift(lift: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean of controlled lifts, overall or per ``by`` columns: every
    (category, event) row weighs the same whatever its cell count."""
    return lift.groupBy(*by).agg(mean_rounded("controlled_event_lift_pp").alias("avg_controlled_lift_pp"))


MEAN_CONTROLLED_LIFT_SQL = f"""WITH lift AS ({CONTROLLED_EVENT_LIFT_SQL})
SELECT {q.mean('controlled_event_lift_pp', 2)} AS avg_controlled_lift_pp FROM lift
"""


def matched_lift_by_category(lift: DataFrame) -> DataFrame:
    """Controlled lift averaged per category over its events, each event weighing the same."""
    return (
        lift.groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            mean_rounded("controlled_event_lift_pp").alias("avg_controlled_lift_pp"),
        )
        .orderBy(F.col("avg_controlled_lift_pp").desc(), F.col("product_category"))
    )


MATCHED_LIFT_BY_CATEGORY_SQL = f"""WITH lift AS ({CONTROLLED_EVENT_LIFT_SQL})
SELECT product_category, count(*) AS event_count,
       {q.mean('controlled_event_lift_pp', 2)} AS avg_controlled_lift_pp
FROM lift GROUP BY product_category
"""


def matched_lift_by_event(lift: DataFrame) -> DataFrame:
    """Controlled lift averaged per sale event over categories, each category weighing the same."""
    return (
        lift.groupBy("sale_event")
        .agg(
            F.count(F.lit(1)).alias("category_count"),
            mean_rounded("controlled_event_lift_pp").alias("avg_controlled_lift_pp"),
        )
        .orderBy(F.col("avg_controlled_lift_pp").desc(), F.col("sale_event"))
    )


MATCHED_LIFT_BY_EVENT_SQL = f"""WITH lift AS ({CONTROLLED_EVENT_LIFT_SQL})
SELECT sale_event, count(*) AS category_count,
       {q.mean('controlled_event_lift_pp', 2)} AS avg_controlled_lift_pp
FROM lift GROUP BY sale_event
"""


def event_discount_lift(snap: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Row-weighted mean discount on event rows and on no-event rows, and the
    difference of the two rounded means in points. Nothing is matched."""
    event = _is_event(no_event)
    means = snap.agg(
        mean_rounded(F.when(event, F.col("discount_pct"))).alias("event_avg_discount_pct"),
        mean_rounded(F.when(~event, F.col("discount_pct"))).alias("no_event_avg_discount_pct"),
    )
    return means.withColumn(
        "lift_pp",
        round_half_away(F.col("event_avg_discount_pct") - F.col("no_event_avg_discount_pct")),
    )


_EVENT_MEAN = q.mean("CASE WHEN sale_event <> 'None' THEN discount_pct END", 4)
_NO_EVENT_MEAN = q.mean("CASE WHEN sale_event = 'None' THEN discount_pct END", 4)

EVENT_DISCOUNT_LIFT_SQL = f"""{q.SNAP_CTE},
m AS (SELECT {_EVENT_MEAN} AS e, {_NO_EVENT_MEAN} AS n FROM snap)
SELECT e AS event_avg_discount_pct, n AS no_event_avg_discount_pct,
       CAST(e - n AS DECIMAL(10,2)) AS lift_pp
FROM m
"""


def event_totals(snap: DataFrame) -> DataFrame:
    """Per sale event (no-event included): discount sum and count, and row count."""
    return snap.groupBy("sale_event").agg(
        F.sum("discount_pct").alias("discount_sum"),
        F.count("discount_pct").alias("discount_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def _lift_by_event_from_totals(
    totals: DataFrame, no_event: str, keep_no_event: bool = False
) -> DataFrame:
    """Per event: its mean, the no-event mean, the lift and the gap to the best
    lift, from :func:`event_totals`. With ``keep_no_event`` the no-event row
    stays too (with NULL lift and gap)."""
    # The per-event totals hold one row per distinct event label, so the
    # unpartitioned windows below run over a handful of rows.
    all_events = Window.partitionBy()
    event = _is_event(no_event)
    mean = F.try_divide(F.col("discount_sum"), F.col("discount_count")).cast("decimal(10,2)")
    lifts = (
        totals.withColumn("event_avg_discount_pct", mean)
        .withColumn(
            "baseline_avg_discount_pct",
            F.max(F.when(~event, F.col("event_avg_discount_pct"))).over(all_events),
        )
        .withColumn(
            "lift_pp",
            F.when(
                event,
                round_half_away(
                    F.col("event_avg_discount_pct") - F.col("baseline_avg_discount_pct")
                ),
            ),
        )
        .withColumn(
            "gap_to_best_pp",
            round_half_away(F.max("lift_pp").over(all_events) - F.col("lift_pp")),
        )
    )
    return lifts if keep_no_event else lifts.filter(event)


def lift_by_event(snap: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Each sale event's mean discount against the overall no-event mean, and its
    gap to the strongest event (0.00 for the best)."""
    return (
        _lift_by_event_from_totals(event_totals(snap), no_event)
        .select(
            "sale_event",
            "event_avg_discount_pct",
            "baseline_avg_discount_pct",
            "lift_pp",
            "gap_to_best_pp",
        )
        .orderBy(F.col("lift_pp").desc_nulls_last(), F.col("sale_event"))
    )


LIFT_BY_EVENT_SQL = f"""{q.SNAP_CTE},
per_event AS (
    SELECT sale_event, {q.mean('discount_pct', 4)} AS event_avg_discount_pct
    FROM snap GROUP BY sale_event
),
base AS (SELECT {q.mean('discount_pct', 4)} AS b FROM snap WHERE sale_event = 'None'),
lifts AS (
    SELECT p.sale_event, p.event_avg_discount_pct, base.b AS baseline_avg_discount_pct,
           CAST(p.event_avg_discount_pct - base.b AS DECIMAL(10,2)) AS lift_pp
    FROM per_event p, base
    WHERE p.sale_event <> 'None'
)
SELECT sale_event, event_avg_discount_pct, baseline_avg_discount_pct, lift_pp,
       CAST(max(lift_pp) OVER () - lift_pp AS DECIMAL(10,2)) AS gap_to_best_pp
FROM lifts
"""


def event_coverage(snap: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Share of all snapshots that fall in a sale event."""
    counts = snap.agg(
        F.count_if(_is_event(no_event)).alias("event_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return counts.withColumn("coverage_pct", share_rounded("event_rows", "total_rows"))


EVENT_COVERAGE_SQL = f"""{q.SNAP_CTE},
c AS (SELECT count_if(sale_event <> 'None') AS event_rows, count(*) AS total_rows FROM snap)
SELECT event_rows, total_rows, {q.share('event_rows', 'total_rows')} AS coverage_pct FROM c
"""


def lift_by_category(snap: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Per category: row-weighted mean discount in events and outside them, and the
    difference in points (unmatched; see :func:`matched_lift_by_category`)."""
    event = _is_event(no_event)
    means = snap.groupBy("product_category").agg(
        mean_rounded(F.when(event, F.col("discount_pct"))).alias("event_avg_discount_pct"),
        mean_rounded(F.when(~event, F.col("discount_pct"))).alias("no_event_avg_discount_pct"),
    )
    return means.withColumn(
        "lift_pp",
        round_half_away(F.col("event_avg_discount_pct") - F.col("no_event_avg_discount_pct")),
    ).orderBy(F.col("lift_pp").desc_nulls_last(), F.col("product_category").asc_nulls_first())


LIFT_BY_CATEGORY_SQL = f"""{q.SNAP_CTE},
m AS (SELECT product_category, {_EVENT_MEAN} AS e, {_NO_EVENT_MEAN} AS n
      FROM snap GROUP BY product_category)
SELECT product_category, e AS event_avg_discount_pct, n AS no_event_avg_discount_pct,
       CAST(e - n AS DECIMAL(10,2)) AS lift_pp
FROM m
"""


def lift_by_event_platform(snap: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """Per (sale event, platform): the event's mean discount against that platform's
    own no-event mean, in points."""
    per_pair = snap.filter(F.col("platform").isNotNull()).groupBy("platform", "sale_event").agg(
        mean_rounded("discount_pct").alias("event_avg_discount_pct")
    )
    on_platform = Window.partitionBy("platform")
    with_base = per_pair.withColumn(
        "baseline_avg_discount_pct",
        F.max(F.when(~_is_event(no_event), F.col("event_avg_discount_pct"))).over(on_platform),
    ).filter(_is_event(no_event))
    return with_base.select(
        "sale_event",
        "platform",
        "event_avg_discount_pct",
        "baseline_avg_discount_pct",
        round_half_away(
            F.col("event_avg_discount_pct") - F.col("baseline_avg_discount_pct")
        ).alias("lift_pp"),
    ).orderBy("sale_event", "platform")


LIFT_BY_EVENT_PLATFORM_SQL = f"""{q.SNAP_CTE},
pairs AS (
    SELECT sale_event, platform, {q.mean('discount_pct', 4)} AS e
    FROM snap WHERE platform IS NOT NULL GROUP BY sale_event, platform
),
base AS (
    SELECT platform, {q.mean('discount_pct', 4)} AS b
    FROM snap WHERE platform IS NOT NULL AND sale_event = 'None' GROUP BY platform
)
SELECT p.sale_event, p.platform, p.e AS event_avg_discount_pct,
       base.b AS baseline_avg_discount_pct, CAST(p.e - base.b AS DECIMAL(10,2)) AS lift_pp
FROM pairs p LEFT JOIN base ON p.platform = base.platform
WHERE p.sale_event <> 'None'
"""


def event_effectiveness_summary(snap: DataFrame, no_event: str = NO_EVENT) -> DataFrame:
    """One row: overall event and no-event means with their lift, event coverage,
    the strongest event by unmatched lift (ties to the first name) and its lead
    over the next-strongest event.

    Everything derives from one small per-event aggregate of the snapshots: its
    rows (one per event label) are ranked and folded into a single row.
    """
    event = _is_event(no_event)
    all_events = Window.partitionBy()
    totals = event_totals(snap)
    ranked = (
        _lift_by_event_from_totals(totals, no_event, keep_no_event=True)
        .withColumn(
            "lift_rank",
            F.when(
                event & F.col("lift_pp").isNotNull(),
                F.row_number().over(
                    all_events.orderBy(
                        F.col("lift_pp").desc_nulls_last(),
                        (~event).cast("int"),
                        F.col("sale_event"),
                    )
                ),
            ),
        )
    )
    folded = ranked.agg(
        F.try_divide(
            F.sum(F.when(event, F.col("discount_sum"))),
            F.sum(F.when(event, F.col("discount_count"))),
        ).cast("decimal(10,2)").alias("event_avg_discount_pct"),
        F.try_divide(
            F.sum(F.when(~event, F.col("discount_sum"))),
            F.sum(F.when(~event, F.col("discount_count"))),
        ).cast("decimal(10,2)").alias("no_event_avg_discount_pct"),
        share_rounded(
            F.coalesce(F.sum(F.when(event, F.col("row_count"))), F.lit(0)),
            F.sum("row_count"),
        ).alias("coverage_pct"),
        F.max(F.when(F.col("lift_rank") == 1, F.col("sale_event"))).alias("best_event"),
        F.max(F.when(F.col("lift_rank") == 1, F.col("lift_pp"))).alias("best_event_lift_pp"),
        F.max(F.when(F.col("lift_rank") == 2, F.col("lift_pp"))).alias("_next_lift"),
    )
    return folded.select(
        "event_avg_discount_pct",
        "no_event_avg_discount_pct",
        round_half_away(
            F.col("event_avg_discount_pct") - F.col("no_event_avg_discount_pct")
        ).alias("lift_pp"),
        "coverage_pct",
        "best_event",
        "best_event_lift_pp",
        round_half_away(F.col("best_event_lift_pp") - F.col("_next_lift")).alias(
            "lead_over_next_pp"
        ),
    )


EVENT_EFFECTIVENESS_SUMMARY_SQL = f"""WITH overall AS ({EVENT_DISCOUNT_LIFT_SQL}),
coverage AS ({EVENT_COVERAGE_SQL}),
lifts AS ({LIFT_BY_EVENT_SQL}),
ranked AS (
    SELECT sale_event, lift_pp,
           row_number() OVER (ORDER BY lift_pp DESC, sale_event) AS r
    FROM lifts WHERE lift_pp IS NOT NULL
),
best AS (
    SELECT max(CASE WHEN r = 1 THEN sale_event END) AS best_event,
           max(CASE WHEN r = 1 THEN lift_pp END) AS best_event_lift_pp,
           max(CASE WHEN r = 2 THEN lift_pp END) AS next_lift
    FROM ranked
)
SELECT overall.event_avg_discount_pct, overall.no_event_avg_discount_pct, overall.lift_pp,
       coverage.coverage_pct, best.best_event, best.best_event_lift_pp,
       CAST(best.best_event_lift_pp - best.next_lift AS DECIMAL(10,2)) AS lead_over_next_pp
FROM overall, coverage, best
"""
