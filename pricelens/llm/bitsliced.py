"""Exact top-k search by integer inner product over a bit-sliced index.

The components of the vectors are quantised to integers and each attribute is
stored as bit slices: one bitmap over the rows of a block for each binary digit.
A query adds the slices that its own digits select, with carry-save bitmap
arithmetic, which leaves every row's score as slices too. The top rows then
follow from the most significant slice down: a slice either settles which rows
are in, or narrows the rows that are still level. Rows level to the last slice
have equal scores and are told apart by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.vectors import dealt, matrix, usable

# Rows of an index block, and queries that one task compares with it.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 4096
# Queries whose scores are added up together.
TOGETHER = 32
# Quantised components stay below this size, so that differences of two fit 64 bits.
LARGEST = 1 << 61

ONES = np.uint64(2**64 - 1)


def quantise(vectors: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(vectors * scale)
    if np.abs(whole).max(initial=0) >= LARGEST:
        raise OverflowError(f"a component times {scale} reaches 2**61")
    return whole.astype(np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row, if they all fit 64 bits."""
    if np.abs((a.astype(float) * b).sum(axis=1)).max(initial=0) >= 2.0**63:
        raise OverflowError("an inner product does not fit 64 bits")
    return (a * b).sum(axis=1)  # parts of a sum may wrap around, and do so back again


def _digits(values: np.ndarray) -> int:
    return max(1, int(values.max(initial=0)).bit_length())


def add_slices(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bit slices ``(query, digit, word)`` of every row's weighted sum, up to a constant
    for each query. ``slices`` is ``(attribute, digit, word)``; a negative weight takes
    the complement of its attribute."""
    width = slices.shape[1]
    size = np.abs(weights)
    # Sums of large sizes are taken as floats, and a little more for their rounding.
    most = int(size.sum(axis=1, dtype=float).max(initial=0) * (1 + 2**-40)) + 1
    digits = (most * ((1 << width) - 1)).bit_length()
    total = np.zeros((len(weights), digits, slices.shape[2]), np.uint64)
    carry = np.zeros_like(total)
    for j, attribute in enumerate(slices):
        signed = attribute ^ np.where(weights[:, j, None, None] < 0, ONES, np.uint64(0))
        for b in range(_digits(size[:, j])):
            chosen = np.where(size[:, j] >> b & 1, ONES, np.uint64(0))
            if not chosen.any():
                continue
            # total + carry + addend = new total + new carry, digit by digit
            t, c = total[:, b:], carry[:, b:]
            either = t ^ c
            both = t & c
            addend = signed & chosen[:, None, None]
            both[:, :width] |= either[:, :width] & addend
            either[:, :width] ^= addend
            total[:, b:] = either
            c[:, 0] = 0
            c[:, 1:] = both[:, :-1]
    over = np.zeros_like(total[:, 0])
    for d in range(digits):
        t, c = total[:, d], carry[:, d]
        total[:, d], over = t ^ c ^ over, t & c | over & (t | c)
    return total


def top_rows(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Bitmaps of each query's ``k`` highest rows of ``among``; rows that are level to
    the last slice are taken from the first row on."""
    sure, level = np.zeros_like(among), among.copy()
    for d in range(scores.shape[1] - 1, -1, -1):
        high = level & scores[:, d]
        many = (np.bitwise_count(sure | high).sum(axis=1) > k)[:, None]
        sure = np.where(many, sure, sure | high)
        level = np.where(many, high, level & ~scores[:, d])
    rest = k - np.bitwise_count(sure).sum(axis=1).astype(np.int64)
    bits = np.unpackbits(level.view(np.uint8), axis=1, bitorder="little")
    bits &= np.cumsum(bits, axis=1) <= rest[:, None]
    return sure | np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def _search(k: int, scale: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(queries):
            ids = rows["vec_id"].to_numpy()
            order = np.argsort(ids)
            ids, values = ids[order], quantise(matrix(rows["vector"])[order], scale)
            query_ids, wanted = queries["query_id"].to_numpy(), quantise(matrix(queries["vector"]), scale)
            shared = min(values.shape[1], wanted.shape[1])
            values, wanted = values[:, :shared], wanted[:, :shared]
            lifted = (values - values.min(axis=0)).T
            words = -(-len(ids) // 64)
            bits = np.zeros((shared, _digits(lifted), words * 64), np.uint8)
            bits[:, :, : len(ids)] = lifted[:, None] >> np.arange(bits.shape[1])[:, None] & 1
            slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
            for at in range(0, len(query_ids), TOGETHER):
                own, weights = query_ids[at : at + TOGETHER], wanted[at : at + TOGETHER]
                among = np.zeros((len(own), words * 64), np.uint8)
                among[:, : len(ids)] = ids != own[:, None]
                among = np.packbits(among, axis=1, bitorder="little").view(np.uint64)
                top = top_rows(add_slices(slices, weights), among, k)
                q, r = np.nonzero(np.unpackbits(top.view(np.uint8), axis=1, bitorder="little"))
                found["query_id"].append(own[q])
                found["vec_id"].append(ids[r])
                found["score"].append(inner_products(weights[q], values[r]))
        return pa.table({n: np.concatenate([np.zeros(0, np.int64), *c]) for n, c in found.items()})

    return run


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the highest
    integer inner product for each row of ``queries``, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and a vector ``column``; each component x counts as
    ``floor(scale * x)``. A query never finds the row with its own id. Vectors that are
    null or hold null or non-finite components take no part, and missing trailing
    components count as zero. Fewer than ``k`` candidates are all returned; an empty
    side gives no rows. Quantised components from 2**61 on, and scores of the ``k`` best that
    do not fit 64 bits, raise an error.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("bigint"), F.col(column).alias("vector")).filter(usable("vector"))

    rows, row_blocks = dealt(clean(vectors), "vec_id", BLOCK_ROWS)
    wanted, query_blocks = dealt(clean(queries).withColumnRenamed("vec_id", "query_id"), "query_id", BLOCK_QUERIES)
    # Every block of rows meets every block of queries, each pair in a task of its own.
    rows = rows.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    wanted = wanted.withColumnRenamed("block", "queries").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    )
    found = (
        rows.groupBy("block", "queries")
        .cogroup(wanted.groupBy("block", "queries"))
        .applyInArrow(_search(k, scale), "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
