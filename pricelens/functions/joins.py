"""Dimension lookups that broadcast only a side of checked size.

A dimension is broadcast when its measured rows and bytes are within bounds. A
larger one is joined by a shuffle that handles skew explicitly: the keys that
hold a large share of the fact rows (one product may hold a third of all
rows) are found once, on a small sample; their fact rows are spread over many
salts and only their dimension rows are replicated once per salt. Both sides use
the same fixed list of keys, so no row can miss its partner however often Spark
evaluates the inputs. Every other key joins as a plain shuffle join, and Spark's
adaptive skew handling splits whatever imbalance remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Largest dimension, in rows and in bytes of its values, that is shipped whole to
# every executor.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20
# Number of tasks a hot key's fact rows are spread over.
LOOKUP_SALTS = 256
# A key is hot when it holds at least this share of the sampled fact rows;
# there can be at most 1 / HOT_SHARE such keys.
HOT_SHARE = 0.01
# Fraction of fact rows sampled to find the hot keys.
SAMPLE_FRACTION = 0.001

_SALT = "_lookup_salt"


def hot_keys(facts: DataFrame, on: Sequence[str], share: float, fraction: float) -> list[tuple]:
    """Keys holding at least ``share`` of a sample of ``facts`` (at most 1/share of them)."""
    seen = Observation()
    sample = facts.select(*on).sample(fraction=fraction, seed=17).observe(seen, F.count("*").alias("rows"))
    counts = sample.dropna().groupBy(*on).count().orderBy(F.desc("count")).limit(int(1 / share)).collect()
    least = max(1.0, share * seen.get["rows"])
    return [tuple(r)[:-1] for r in counts if r["count"] >= least]


def _value_bytes(df: DataFrame) -> Column:
    sizes = [F.coalesce(F.octet_length(c), F.lit(0)) if kind == "string" else F.lit(8) for c, kind in df.dtypes]
    return sum(sizes, F.lit(0)).cast("bigint")


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    salts: int = LOOKUP_SALTS,
    how: str = "inner",
    hot_share: float = HOT_SHARE,
    sample_fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Equi-join (``inner`` or ``left``) of ``facts`` with ``dim`` on the columns ``on``.
    The dimension is measured first. NULL keys never match.
    """
    on = list(on)
    rows, size = dim.agg(F.count("*"), F.coalesce(F.sum(_value_bytes(dim)), F.lit(0))).first()
    if rows <= max_broadcast_rows and size <= max_broadcast_bytes:
        return facts.join(F.broadcast(dim), on, how)
    key = F.struct(*[F.col(c) for c in on])
    keys = [F.struct(*[F.lit(v).cast(dict(dim.dtypes)[c]).alias(c) for c, v in zip(on, k)])
            for k in hot_keys(facts, on, hot_share, sample_fraction)]
    hot = F.coalesce(key.isin(*keys), F.lit(False)) if keys else F.lit(False)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts))
    salted_facts = facts.withColumn(_SALT, F.when(hot, spread).otherwise(F.lit(0)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    salted_dim = dim.withColumn(_SALT, F.explode(F.when(hot, every).otherwise(F.array(F.lit(0)))))
    return salted_facts.join(salted_dim, on + [_SALT], how).drop(_SALT)
