"""Near-duplicate documents by MinHash, confirmed on their full sets of word shingles.

1. Every document becomes the set of its hashed shingles; equal sets form one class.
2. Many universal hash functions each keep their smallest value over the set. Their rows are
   cut into bands, and classes that agree in a whole band meet in a bucket. One bit of each
   minimum makes a sketch, and sketches that differ in few bits may belong to similar sets.
   Each bucket passes on only as many such pairs as keep its members connected, and connected
   components of these pairs are regions: every link lies within one region.
3. In each region, all full sets are compared with that of its largest class. The few members that
   are not similar to it are compared with the whole region, in blocks.
4. Connected components over the confirmed links are the groups.

Groups of copies of any size thus cost one comparison a member, except for what lies at the edge
of the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.hashing import P1, P2, P3, xxh64
from pricelens.llm.storage import Scratch

# Bands of so many minima: sets of similarity 0.85 miss each other in all of them once in 4 million times.
BANDS, ROWS = 32, 6
# Members of a bucket or region that are compared in one block.
BLOCK = 2048
# Bytes of text worked on at a time, and shingles that are hashed together.
TOGETHER, STEP = 1 << 20, 512
# ASCII white space: tab to carriage return, and space.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_rng = np.random.default_rng(11)
# The universal functions h(x) = (a x + b) mod 2^64 with odd a, of which the high half counts.
FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
SHIFTS = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64)[:, None]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(33)) * P2
    h = (h ^ h >> np.uint64(29)) * P3
    return h ^ h >> np.uint64(32)


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each UTF-8 text's shingles of ``words`` words.

    Only ASCII white space parts words and only A-Z are lower-cased. A text with fewer words
    is one shingle; one without words has an empty set.
    """
    texts = [t or b"" for t in texts]
    raw = np.frombuffer(b"\n".join(texts).lower() + b"\n" * 9, np.uint8)
    space = WHITE[raw]
    begins = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if not space[0]:
        begins = np.concatenate([[0], begins])
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    first = np.searchsorted(begins, np.cumsum([0] + [len(t) + 1 for t in texts]))
    hashes = xxh64(raw, begins, ends - begins, 0)
    n_words = np.diff(first)
    n = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n - first[:-1], n)
    size = np.minimum(n_words[owner], words)
    joined = size.astype(np.uint64)
    for i in range(words):
        there = i < size
        joined[there] = _mixed(joined[there] * P1 + hashes[at[there] + i])
    cuts = np.cumsum(n)
    return [np.unique(joined[b - c : b]) for b, c in zip(cuts, n)]


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bands, sketch)`` of a non-empty set: a hash of each band of minima, and one bit of every
    minimum in 64-bit words."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), STEP):
        np.minimum(least, (FACTORS * shingles[i : i + STEP] + SHIFTS).min(axis=1), out=least)
    least >>= np.uint64(32)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        bands = _mixed(bands * P1 + row)
    return bands.view(np.int64), np.packbits((least & np.uint64(1)).astype(bool)).view(np.int64)


def differing_bits(similarity: float) -> int:
    """Differing bits that the sketches of sets of at least ``similarity`` exceed once in a million times."""
    p = (1 - similarity) / 2
    return math.ceil(BANDS * ROWS * p + 5 * math.sqrt(BANDS * ROWS * p * (1 - p)))


def _per_document(docs: DataFrame, words: int, columns: dict[str, pa.DataType], schema: str, row) -> DataFrame:
    """``row(doc_id, shingles)`` of every document, a megabyte of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            grown = np.cumsum([len(t or b"") for t in texts])
            cuts = np.flatnonzero(np.diff(grown // TOGETHER, prepend=-1)).tolist() + [len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                rows = [row(i, s) for i, s in zip(ids[a:b], shingle_sets(texts[a:b], words))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), columns.values())], names=list(columns)
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, schema)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Number of shingles, key of the set, bands and sketch of every document."""

    def row(doc_id, shingles):
        bands, sketch = signature(shingles) if len(shingles) else (None, None)
        return doc_id, len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), bands, sketch

    many = pa.list_(pa.int64())
    columns = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.binary(), "bands": many, "sketch": many}
    schema = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>"
    return _per_document(docs, words, columns, schema, row)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(node, shingles)``: the full set of every document."""
    columns = {"node": pa.int64(), "shingles": pa.list_(pa.int64())}
    return _per_document(docs, words, columns, "node bigint, shingles array<bigint>", lambda i, s: (i, s.view(np.int64)))


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal the rows of every group with two or more ``node``s to tasks. A group beyond one block is
    split into parts, and each two of its parts meet once."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    part = F.pmod(F.xxhash64("node"), blocks).alias("part")
    parted = rows.join(sizes, group).select(*rows.columns, part, F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    key = [group, "low", "high"]
    dealt = parted.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    return dealt.select(*key, "part", *[c for c in rows.columns if c != group]).repartition(*key).sortWithinPartitions(*key)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(two parts?, parts, nodes, sketches, further columns)`` of each dealt group."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (_, low, high), members in groupby(rows, key=lambda r: r[:3]):
        parts, nodes, sketches, *others = zip(*(r[3:] for r in members))
        yield low != high, np.array(parts), nodes, np.array(sketches, np.int64).view(np.uint64), *others


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["u", "v"])


def likely_pairs(buckets: DataFrame, limit: int) -> DataFrame:
    """Edges that connect all members of a ``bucket`` whose ``sketch``es differ in at most ``limit`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for two, parts, nodes, sketches in _groups(batches):
            pairs, left = [], np.arange(len(nodes))
            while len(left):
                stack, left = [left[0]], left[1:]
                while stack and len(left):
                    i = stack.pop()
                    near = np.bitwise_count(sketches[left] ^ sketches[i]).sum(axis=1) <= limit
                    if two:
                        near &= parts[left] != parts[i]
                    found, left = left[near].tolist(), left[~near]
                    pairs += [(nodes[j], nodes[i]) for j in found]
                    stack += found
            if pairs:
                yield _edges(pairs)

    return _in_blocks(buckets, "bucket").mapInArrow(run, "u bigint, v bigint")


def _similar(common: int | Column, a: int | Column, b: int | Column, percent: int) -> bool | Column:
    """Whether two sets of a and b members with ``common`` ones are similar enough."""
    return 100 * common >= percent * (a + b - common)


def links_at_the_edge(members: DataFrame, limit: int, percent: int) -> DataFrame:
    """Edges that connect every member that is not ``settled`` with all members of its ``region`` whose
    full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for two, parts, nodes, sketches, settled, shingles in _groups(batches):
            sets = [frozenset(s) for s in shingles]
            # Members with equal marks are connected already; settled ones are, through the largest class.
            marks = np.where(settled, -1, np.arange(len(nodes)))
            pairs = []
            for i in np.flatnonzero(~np.array(settled)).tolist():
                near = (np.bitwise_count(sketches ^ sketches[i]).sum(axis=1) <= limit) & (marks != marks[i])
                if two:
                    near &= parts != parts[i]
                for j in np.flatnonzero(near).tolist():
                    if marks[i] != marks[j] and _similar(len(sets[i] & sets[j]), len(sets[i]), len(sets[j]), percent):
                        pairs.append((nodes[i], nodes[j]))
                        marks[marks == marks[i]] = marks[j]
            if pairs:
                yield _edges(pairs)

    return _in_blocks(members, "region").mapInArrow(run, "u bigint, v bigint")


def minhash_groups(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every document.

    Documents are linked when the shared shingles of their sets make up at least ``percent`` of all
    theirs; ``component_id`` is the smallest ``doc_id`` reached over links, itself included, and
    ``kept`` marks the document that has this id. ``docs`` needs ``doc_id`` and ``text``; further
    columns are ignored, whatever their names.

    Null and empty texts have no shingles and are linked with nothing. Rows that share an id count as
    linked with whatever one of them resembles. A row without an id takes the component of its
    copies; if there is none, its component is null and it is kept. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "minhash")
    limit = differing_bits(percent / 100)
    signed = scratch.keep(signatures(docs, words))
    full = signed.filter("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).dropna()
    classes = scratch.keep(
        full.withColumnRenamed("doc_id", "node").join(classes, ["set_key", "node"]).select("set_key", "node", "copies", "bands", "sketch")
    )
    buckets = classes.select(F.explode("bands").alias("bucket"), "node", "sketch")
    regions = connected_components(likely_pairs(buckets, limit), scratch).withColumnRenamed("component", "region")
    regions = regions.join(classes.select("node", "copies", "sketch"), "node")
    sets = full_sets(docs.join(regions.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), words)
    members = scratch.keep(regions.join(sets, "node"))
    largest = members.groupBy("region").agg(F.min(F.struct(-F.col("copies"), "node")).alias("first")).select(F.col("first.node").alias("node"))
    centres = members.join(largest, "node").select("region", F.col("node").alias("centre"), F.col("shingles").alias("central"))
    common = F.size(F.array_intersect("shingles", "central"))
    settled = _similar(common, F.size("shingles"), F.size("central"), percent)
    compared = scratch.keep(members.join(centres, "region").select("node", "region", "centre", settled.alias("settled")))
    open_regions = compared.filter("not settled").select("region").distinct()
    rest = members.join(open_regions, "region", "left_semi").join(compared.select("node", "settled"), "node")
    edges = links_at_the_edge(rest.select("region", "node", "sketch", "settled", "shingles"), limit, percent).unionByName(
        compared.filter("settled").select(F.col("node").alias("u"), F.col("centre").alias("v"))
    )
    found = connected_components(edges, scratch)
    named = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(named.distinct(), "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
