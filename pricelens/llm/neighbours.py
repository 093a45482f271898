"""Approximate nearest neighbours over a graph built by NN-descent.

Every vector starts with the nearest vectors of a few random blocks. Then, in each
iteration, the neighbours of a vector, in either direction, are introduced to each
other: a neighbour of a neighbour is likely to be a neighbour. Links are marked as fresh
in the iteration after they are found, and only pairs with a fresh link to the vector are
introduced, as all others have met before. The graph settles after a few joins. A query walks it greedily: it looks at the neighbours of the nearest
vectors found so far until none of them is new.

The graph is built on vectors rounded to a byte for each component; searches measure
distances on the original vectors. Equal vectors share one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import Scratch
from pricelens.llm.vectors import matrix, usable

# Neighbours of each node, and rows of the blocks that the first ones come from.
DEGREE, BLOCK_ROWS, DEALS = 40, 1024, 3
# Members of a neighbourhood that are introduced to each other at a time.
TOGETHER = 192
# Iterations end once distances shrink by less than this share, or after so many.
SETTLED, ITERATIONS = 0.005, 12
# Nearest nodes whose neighbours a query looks at, as a multiple of what it asks for.
WIDTH = 12

LINK = "node bigint, other bigint, distance float, fresh boolean"


def _rounded(vectors: np.ndarray) -> list[bytes]:
    """Each vector as its largest component (4 bytes) and a signed byte per component."""
    top = np.maximum(np.abs(vectors).max(axis=1, initial=0), 1e-30)
    codes = np.rint(vectors / top[:, None] * 127).astype(np.int8)
    return [t.tobytes() + c.tobytes() for t, c in zip(top.astype(np.float32), codes)]


def _restored(codes: list[bytes]) -> np.ndarray:
    """The vectors behind ``codes``; missing trailing components are zero."""
    width = max(map(len, codes))
    rows = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in codes), np.uint8).reshape(-1, width)
    top = np.ascontiguousarray(rows[:, :4]).view(np.float32)
    return rows[:, 4:].view(np.int8) * (top / 127)


def _distances(a: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)
    out = np.sqrt(np.maximum(squares[:, None] + squares - 2 * a @ a.T, 0))
    np.fill_diagonal(out, np.inf)
    return out


def _links(node: np.ndarray, other: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    fresh = np.ones(len(node), bool)
    columns = [pa.array(node, pa.int64()), pa.array(other, pa.int64()), pa.array(distance, pa.float32()), pa.array(fresh)]
    return pa.RecordBatch.from_arrays(columns, names=["node", "other", "distance", "fresh"])


def _first_links(degree: int):
    def run(rows: pa.Table) -> pa.Table:
        ids, distances = rows["node"].to_numpy(), _distances(_restored(rows["code"].to_pylist()))
        k = min(degree, len(ids) - 1)
        near = np.argpartition(distances, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
        own = np.repeat(np.arange(len(ids)), near.shape[1])
        near = near.ravel()
        return pa.Table.from_batches([_links(ids[own], ids[near], distances[own, near])])

    return run


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs over members sorted by centre. Of the pairs with a fresh member, proposes each that
    improves on the farthest neighbour of one of them; a neighbourhood cut by a batch is
    introduced in two parts."""
    for batch in batches:
        centre, ids, farthest = (batch.column(n).to_numpy() for n in ("centre", "node", "farthest"))
        if not len(ids):
            continue
        fresh = batch.column("fresh").to_numpy(zero_copy_only=False)
        vectors = _restored(batch.column("code").to_pylist())
        cuts = np.append(np.flatnonzero(np.diff(centre, prepend=centre[0] - 1)), len(ids))
        found = [(ids[:0], ids[:0], farthest[:0])]
        for a, b in zip(cuts, cuts[1:]):
            for at in range(a, b, TOGETHER):
                end = min(at + TOGETHER, b)
                new = fresh[at:end]
                if not new.any():
                    continue
                distances = _distances(vectors[at:end])
                u, v = np.nonzero((distances < farthest[at:end, None]) & (new | new[:, None]))
                found.append((ids[at + u], ids[at + v], distances[u, v]))
        yield _links(*(np.concatenate(c) for c in zip(*found)))


def _nearest(links: DataFrame, degree: int) -> DataFrame:
    best = Window.partitionBy("node").orderBy("distance", "other")
    # A pair that is found again is not fresh.
    links = links.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.bool_and("fresh").alias("fresh"))
    return links.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= degree).drop("_rank")


def _both_ways(links: DataFrame) -> DataFrame:
    both = links.select("node", "other", "fresh").union(links.select("other", "node", "fresh"))
    return both.repartition("node").groupBy("node", "other").agg(F.bool_and("fresh").alias("fresh"))


def neighbour_graph(nodes: DataFrame, scratch: Scratch, degree: int = DEGREE) -> DataFrame:
    """``(node, other, distance, fresh)``: about the ``degree`` nearest nodes of every node.

    ``nodes`` has ``node`` and ``vector``.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array(_rounded(matrix(batch.column("vector"))), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), packed], names=["node", "code"])

    coded = scratch.keep(nodes.select("node", "vector").mapInArrow(codes, "node bigint, code binary"))
    blocks = max(1, -(-coded.count() // BLOCK_ROWS))
    first = None
    for deal in range(DEALS):  # links within one deal alone would never leave its blocks
        dealt = coded.withColumn("block", F.pmod(F.xxhash64("node", F.lit(deal)), F.lit(blocks)))
        found = dealt.groupBy("block").applyInArrow(_first_links(degree), LINK)
        first = found if first is None else first.union(found)
    links = scratch.keep(_nearest(first, degree))
    total = links.agg(F.sum("distance")).first()[0]
    for _ in range(ITERATIONS):
        farthest = links.groupBy("node").agg(F.max("distance").alias("farthest"), F.count("*").alias("n"))
        # A node that has fewer neighbours than it may have takes any.
        reach = farthest.select("node", F.when(F.col("n") < degree, F.lit(float("inf"))).otherwise(F.col("farthest")).alias("farthest"))
        # A vector that is near to very many is the centre of several neighbourhoods.
        most = F.count("*") + degree
        crowds = links.groupBy("other").agg(F.ceil(most / (4 * TOGETHER)).alias("parts")).filter("parts > 1")
        part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
        introduced = (
            _both_ways(links)
            .join(crowds, "other", "left")
            .select("node", F.xxhash64("other", part).alias("centre"), "fresh")
            .join(coded.join(reach, "node", "left").fillna(float("inf"), ["farthest"]), "node")
            .repartition("centre")
            .sortWithinPartitions("centre")
            .mapInArrow(_introduce, LINK)
        )
        known = links.withColumn("fresh", F.lit(False))
        links = scratch.keep(_nearest(known.unionByName(introduced), degree))
        before, total = total, links.agg(F.sum("distance")).first()[0]
        # The sum grows only while nodes still gain neighbours.
        if not before or 0 <= before - total < SETTLED * before:
            break
    return links


def _distance(a: str, b: str) -> Column:
    zero = F.lit(0.0)
    squares = F.zip_with(a, b, lambda x, y: F.pow(F.coalesce(x, zero) - F.coalesce(y, zero), F.lit(2.0)))
    return F.sqrt(F.aggregate(squares, zero, lambda total, x: total + x))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of ``vectors`` found for each
    row of ``queries``, by Euclidean distance, ties to the smaller ``vec_id``.

    ``queries`` are rows of ``vectors``; each starts from its own node and never finds its
    own id. Null and zero vectors, and those with null or non-finite components, take no
    part; missing trailing components count as zero. Fewer than ``k`` candidates are all
    returned; an empty side gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("bigint"), F.col(column).cast("array<double>").alias("vector"))
        return rows.filter(usable("vector") & F.exists("vector", lambda x: x != 0))

    rows = clean(vectors)
    # Of equal vectors, the first k + 1 ids can appear in a result.
    first = Window.partitionBy("vector").orderBy("vec_id")
    members = rows.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") <= k + 1)
    members = scratch.keep(members.withColumn("node", F.min("vec_id").over(Window.partitionBy("vector"))).drop("_rank"))
    nodes = members.filter("vec_id = node").select("node", "vector")
    links = scratch.keep(_both_ways(neighbour_graph(nodes, scratch, max(DEGREE, k))).drop("fresh"))

    wanted = scratch.keep(clean(queries).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), "vector", "node"))
    found = scratch.keep(wanted.select("query_id", "node", F.lit(0.0).alias("score"), F.lit(True).alias("fresh")))
    asked = wanted.select("query_id", F.col("vector").alias("asked"))
    nearest = Window.partitionBy("query_id").orderBy("score", "node")
    while found.filter("fresh").limit(1).count():
        reached = found.filter("fresh").select("query_id", "node").join(links, "node").select("query_id", F.col("other").alias("node"))
        new = (
            reached.distinct()
            .join(found.select("query_id", "node"), ["query_id", "node"], "left_anti")
            .join(nodes, "node")
            .join(asked, "query_id")
            .select("query_id", "node", _distance("asked", "vector").alias("score"), F.lit(True).alias("fresh"))
        )
        known = found.withColumn("fresh", F.lit(False))
        found = scratch.keep(
            known.unionByName(new).withColumn("_rank", F.row_number().over(nearest)).filter(F.col("_rank") <= WIDTH * k + 1).drop("_rank")
        )
    ranked = found.join(members.select("node", "vec_id"), "node").filter("vec_id <> query_id")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
