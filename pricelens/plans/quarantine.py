"""The fact load with a quarantine: rows that the warehouse cannot hold are set aside.

The raw snapshots are parsed once, into a staged table that says for every row why it cannot
be loaded, if so. Dimensions, fact and quarantine are derived from it, written, checked against the
warehouse's constraints and only then published, all together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators import checks, cleaning
from pricelens.operators.duckdb_sql import SNAP_SELECT_SQL
from pricelens.operators.fact import DROP_REASONS
from pricelens.plans.load import FACT_TABLE, stamped_fact
from pricelens.plans.refresh import LABELS, build_dimensions
from pricelens.schema import DIMENSION_NAMES, MAX_LABEL_LENGTH, MAX_MODEL_NAME_LENGTH, RAW_COLUMNS
from pricelens.sources.warehouse import Warehouse, version_of

QUARANTINE_TABLE = "quarantined_snapshots"


class ConstraintsViolatedError(RuntimeError):
    """Tables that were written break a constraint, so nothing was published."""


def _too_long(label: str) -> Column:
    limit = MAX_MODEL_NAME_LENGTH if label == "model_name" else MAX_LABEL_LENGTH
    return F.coalesce(F.length(label) > limit, F.lit(False))


def quarantine_reasons() -> Column:
    """All reasons why a parsed snapshot cannot be loaded, joined by commas; empty if it can."""
    too_long = F.lit(False)
    for label in LABELS:
        too_long = too_long | _too_long(label)
    missing = [F.when(F.col(column).isNull(), reason) for reason, column in DROP_REASONS]
    return F.concat_ws(",", *missing, F.when(too_long, "label_too_long"))


def check_before_publishing(dims: dict[str, DataFrame], fact: DataFrame) -> None:
    """Raise :class:`ConstraintsViolatedError` if a written table breaks a declared key, not-null rule,
    label length or foreign key."""
    broken = checks.audit_constraints(dims, fact).filter("violation_count > 0").collect()
    if broken:
        names = ", ".join(f"{r.table_name}.{r.rule} ({r.violation_count})" for r in broken)
        raise ConstraintsViolatedError(f"nothing was published: {names}")


def load_with_quarantine(
    raw: DataFrame, warehouse: Warehouse, run_ts: dt.datetime, existing: dict[str, DataFrame | None] | None = None
) -> DataFrame:
    """Refresh the dimensions, rebuild the fact and replace the quarantine; return the quarantine.

    A quarantined row keeps its text exactly as captured, with its ``reasons``. Labels beyond the
    warehouse's length become no members. ``existing`` is the state of the dimensions to refresh
    over, by default the warehouse's. On any failure the previous tables stay current.
    """
    version = version_of(run_ts)
    captured = raw.withColumn("captured", F.struct(*RAW_COLUMNS))
    parsed = cleaning.parse_snapshots(captured, carry=("captured",)).withColumn("reasons", quarantine_reasons())
    parsed = parsed.withColumn("captured", F.when(F.col("reasons") != "", F.col("captured")))
    staged = warehouse.spark.read.parquet(warehouse.write(parsed, "staged_snapshots", version))

    written: dict[str, str] = {}

    def stored(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        written[name] = warehouse.write(df, name, version, partition_by)
        return warehouse.spark.read.parquet(written[name])

    if existing is None:
        existing = warehouse.tables(DIMENSION_NAMES) or {}
    members = staged.withColumns({c: F.when(~_too_long(c), F.col(c)) for c in LABELS})
    dims = {name: stored(name, dim) for name, dim in build_dimensions(members, existing, run_ts).items()}
    fact = stored(FACT_TABLE, stamped_fact(staged.filter("reasons = ''"), dims, run_ts), ("snapshot_year",))
    quarantine = stored(QUARANTINE_TABLE, staged.filter("reasons <> ''").select("captured.*", "reasons"))
    check_before_publishing(dims, fact)
    rows, aside, loaded = staged.count(), quarantine.count(), fact.count()
    if rows != aside + loaded:
        raise ConstraintsViolatedError(f"nothing was published: {aside} rows set aside and {loaded} loaded of {rows}")
    warehouse.commit(written, run_ts)
    return quarantine


# Reference SQL (DuckDB): the raw rows beside what they parse to.
QUARANTINED_SQL = f"""
WITH snap AS ({SNAP_SELECT_SQL}),
judged AS (
    SELECT price_observations.*, concat_ws(',',
        CASE WHEN snap.snapshot_date IS NULL THEN 'invalid_date' END,
        CASE WHEN snap.product_category IS NULL THEN 'missing_category' END,
        CASE WHEN snap.model_name IS NULL THEN 'missing_model' END,
        CASE WHEN snap.platform IS NULL THEN 'missing_platform' END,
        CASE WHEN snap."condition" IS NULL THEN 'missing_condition' END,
        CASE WHEN snap.stock_status IS NULL THEN 'missing_stock_status' END,
        CASE WHEN length(snap.model_name) > {MAX_MODEL_NAME_LENGTH}
               OR greatest(length(snap.product_category), length(snap.platform), length(snap."condition"),
                           length(snap.sale_event), length(snap.stock_status)) > {MAX_LABEL_LENGTH}
             THEN 'label_too_long' END) AS reasons
    FROM price_observations POSITIONAL JOIN snap
)
SELECT * FROM judged WHERE reasons <> ''
"""
