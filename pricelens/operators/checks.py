"""Data checks: table row counts, raw-to-fact reconciliation and a constraint audit.

Parquet tables cannot enforce keys, so the warehouse's declared constraints
(primary and natural keys, NOT NULL columns, label lengths and foreign keys)
are checked by a job that counts violations per table and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.joins import lookup
from pricelens.operators import duckdb_sql as q
from pricelens.schema import (
    DIMENSION_NAMES,
    DIMENSION_SCHEMAS,
    LABEL_DIMENSIONS,
    MAX_LABEL_LENGTH,
    MAX_MODEL_NAME_LENGTH,
)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (all rows counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dimension_row_counts(dims: dict[str, DataFrame]) -> DataFrame:
    """Row count of each of the six dimensions."""
    return table_row_counts({name: dims[name] for name in DIMENSION_NAMES})


def reconcile_row_counts(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: raw snapshot rows and loaded fact rows; the gap is what the load dropped."""
    tagged = raw.select(F.lit(1).alias("_raw"), F.lit(0).alias("_fact")).unionByName(
        fact.select(F.lit(0).alias("_raw"), F.lit(1).alias("_fact"))
    )
    return tagged.agg(
        F.coalesce(F.sum("_raw"), F.lit(0)).cast("bigint").alias("raw_row_count"),
        F.coalesce(F.sum("_fact"), F.lit(0)).cast("bigint").alias("fact_row_count"),
    )


def _rule(table: str, rule: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violation_count"),
    )


def _repeated(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of key values occurring more than once (each counted once)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).agg(F.count_if(F.col("_c") > 1).alias("n"))


_DIM_KEYS = {
    "dim_date": ("date_key", None),
    "dim_product": ("product_key", ["product_category", "model_name"]),
    **{d: (k, [n]) for d, (_, k, n) in LABEL_DIMENSIONS.items()},
}
_NULLABLE = {"first_seen_date", "last_seen_date", "updated_at"}


def _too_long(dimension: str):
    if dimension == "dim_product":
        return (F.length("product_category") > MAX_LABEL_LENGTH) | (
            F.length("model_name") > MAX_MODEL_NAME_LENGTH
        )
    name = LABEL_DIMENSIONS[dimension][2]
    return F.length(name) > MAX_LABEL_LENGTH


def audit_dimension(name: str, dim: DataFrame) -> list[DataFrame]:
    """Violation counts of one dimension's declared constraints."""
    key, natural = _DIM_KEYS[name]
    required = [f.name for f in DIMENSION_SCHEMAS[name].fields if f.name not in _NULLABLE]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    rules = [
        _rule(name, "primary_key_unique", _repeated(dim, [key])),
        _rule(name, "not_null", dim.agg(F.count_if(any_null).alias("n"))),
    ]
    if natural is not None:
        rules.append(_rule(name, "natural_key_unique", _repeated(dim, natural)))
        rules.append(_rule(name, "label_length", dim.agg(F.count_if(_too_long(name)).alias("n"))))
    return rules


_FACT_KEYS = {
    "fk_date": ("date_key", "dim_date"),
    "fk_product": ("product_key", "dim_product"),
    "fk_platform": ("platform_key", "dim_platform"),
    "fk_condition": ("condition_key", "dim_condition"),
    "fk_sale_event": ("sale_event_key", "dim_sale_event"),
    "fk_stock_status": ("stock_status_key", "dim_stock_status"),
}


def audit_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> list[DataFrame]:
    """Violation counts of the fact's key, NOT NULL and foreign-key constraints.

    All foreign keys and NOT NULL rules are checked in one pass over the fact,
    which is marked by size-checked lookups of each dimension's key set; only
    the primary-key check shuffles (by key).
    """
    marked = fact
    for rule, (column, dimension) in _FACT_KEYS.items():
        keys = dims[dimension].select(F.col(column)).distinct().withColumn(f"_in_{rule}", F.lit(True))
        marked = lookup(marked, keys, [column], how="left")
    not_null_cols = [c for c, _ in _FACT_KEYS.values()] + ["loaded_at"]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in not_null_cols])
    counts = marked.agg(
        F.count_if(any_null).alias("not_null"),
        *[F.count_if(F.col(f"_in_{rule}").isNull()).alias(rule) for rule in _FACT_KEYS],
    )
    stacked = ", ".join(f"'{r}', `{r}`" for r in ["not_null", *_FACT_KEYS])
    per_rule = counts.select(
        F.lit("fact_price_snapshot").alias("table_name"),
        F.expr(f"stack({len(_FACT_KEYS) + 1}, {stacked}) AS (rule, violation_count)"),
    ).select("table_name", "rule", F.col("violation_count").cast("bigint"))
    return [
        _rule("fact_price_snapshot", "primary_key_unique", _repeated(fact, ["price_snapshot_key"])),
        per_rule,
    ]


def audit_constraints(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """One row per (table, rule) with its violation count, zeros included."""
    parts = [p for name in DIMENSION_NAMES for p in audit_dimension(name, dims[name])]
    parts += audit_fact(fact, dims)
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB).
DIMENSION_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}_prior" for name in DIMENSION_NAMES
)

RECONCILE_ROW_COUNTS_SQL = f"""{q.SNAP_CTE}
SELECT count(*) AS raw_row_count,
       count_if(snapshot_date IS NOT NULL AND product_category IS NOT NULL
                AND model_name IS NOT NULL AND platform IS NOT NULL
                AND "condition" IS NOT NULL AND stock_status IS NOT NULL) AS fact_row_count
FROM snap
"""


def _audit_sql() -> str:
    """Reference SQL (DuckDB) for the audit of a warehouse refreshed over the
    published ``*_prior`` state and then loaded: keys, NOT NULL rules and
    foreign keys hold by construction, so only over-long labels count."""
    members = {
        "dim_platform": ("platform", "platform_name"),
        "dim_condition": ('"condition"', "condition_name"),
        "dim_sale_event": ("sale_event", "sale_event_name"),
        "dim_stock_status": ("stock_status", "stock_status_name"),
    }
    ctes = [
        "products AS (SELECT product_category, model_name FROM dim_product_prior UNION "
        "SELECT DISTINCT product_category, model_name FROM snap WHERE product_category IS NOT NULL "
        "AND model_name IS NOT NULL AND snapshot_date IS NOT NULL)"
    ]
    for dim, (column, name) in members.items():
        ctes.append(
            f"{dim}_members AS (SELECT {name} AS n FROM {dim}_prior UNION "
            f"SELECT DISTINCT {column} FROM snap WHERE {column} IS NOT NULL)"
        )
    rows = []
    for dim in DIMENSION_NAMES:
        rows.append((dim, "primary_key_unique", "0"))
        rows.append((dim, "not_null", "0"))
        if dim == "dim_date":
            continue
        rows.append((dim, "natural_key_unique", "0"))
        if dim == "dim_product":
            too_long = (
                f"(SELECT count(*) FROM products WHERE length(product_category) > {MAX_LABEL_LENGTH} "
                f"OR length(model_name) > {MAX_MODEL_NAME_LENGTH})"
            )
        else:
            too_long = f"(SELECT count(*) FROM {dim}_members WHERE length(n) > {MAX_LABEL_LENGTH})"
        rows.append((dim, "label_length", too_long))
    fact_rules = ["primary_key_unique", "not_null", "fk_date", "fk_product", "fk_platform",
                  "fk_condition", "fk_sale_event", "fk_stock_status"]
    rows += [("fact_price_snapshot", rule, "0") for rule in fact_rules]
    body = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST({v} AS BIGINT) AS violation_count"
        for t, r, v in rows
    )
    return f"{q.SNAP_CTE},\n" + ",\n".join(ctes) + "\n" + body


AUDIT_CONSTRAINTS_SQL = _audit_sql()
