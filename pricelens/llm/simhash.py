"""Near-duplicate documents by SimHash fingerprints compared as vertical bit planes.

A document's fingerprint has a bit for each bit position of its shingle hashes:
1 if that bit is set in more than half of them. Two fingerprints are linked when
at most ``radius`` bits differ. Candidates share at least two untouched segments of
bits (of ``radius + 2`` segments two always stay untouched), so no link is lost and
buckets stay small in large tables. Within a bucket, the fingerprints lie as bit planes: one machine word holds
the same bit of 64 documents, and full adders count the differing bits of all
pairs at once until every pair has exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.hashing import xxh64
from pricelens.llm.storage import Scratch

BITS = 64
# Seed of the shingle hash.
SEED = 42
# Most fingerprints compared in one block; larger buckets are dealt out to pairs of blocks.
BLOCK = 1024
# Bytes of text and shingles that are worked on at a time.
TOGETHER = 1 << 20
STEP = 1 << 16
# ASCII white space: tab to carriage return, and space.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Pairs whose counters are updated together, over all buckets of an array.
PAIRS = 1 << 20
# Planes added between two looks at whether any pair is still within the radius.
LOOK_EVERY = 12


def text_fingerprints(texts: list[bytes | None], words: int) -> np.ndarray:
    """The 64-bit SimHash of each UTF-8 text over shingles of ``words`` words, as int64.

    Only ASCII white space parts words and only A-Z are lower-cased. A text with
    fewer words is one shingle; an empty or null text has fingerprint 0.
    """
    texts = [t or b"" for t in texts]
    raw = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    word = ~WHITE[raw]
    begins = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(begins, offsets)
    n_words = np.diff(first)
    # Keep each word and one space after it.
    kept = word.copy()
    kept[1:] |= word[:-1]
    data = np.concatenate([np.where(word, raw, np.uint8(32))[kept], np.zeros(8, np.uint8)])
    ends = np.flatnonzero(~word[kept])
    starts = np.concatenate([[0], ends[:-1] + 1])
    n_shingles = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), n_shingles)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles - first[:-1], n_shingles)
    end = np.minimum(begin + words, first[owner + 1]) - 1
    ones = np.zeros((len(texts), BITS), np.int64)
    for at in range(0, len(owner), STEP):
        a, b, own = begin[at : at + STEP], end[at : at + STEP], owner[at : at + STEP]
        hashes = xxh64(data, starts[a], ends[b] - starts[a], SEED)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS)
        cuts = np.flatnonzero(np.diff(own, prepend=-1))
        for i, j in zip(cuts, np.append(cuts[1:], len(own))):
            ones[own[i]] += bits[i:j].sum(axis=0, dtype=np.int32)
    return np.packbits(ones * 2 > n_shingles[:, None], axis=1).view(">i8")[:, 0].astype(np.int64)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t or b"") for t in texts])
            cuts = np.flatnonzero(np.diff(sizes // TOGETHER, prepend=-1)).tolist() + [len(texts)]
            values = [text_fingerprints(texts[a:b], words) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *values]))],
                names=["doc_id", "fingerprint"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def bucket_masks(radius: int) -> list[int]:
    """Masks, as signed 64-bit numbers, of which one at least covers no differing bit of any
    two fingerprints within ``radius``: each covers two of ``radius + 2`` segments."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    spans = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [one | other for one, other in combinations(spans, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs with at most ``radius`` differing bits, in several buckets at once.

    Row g of ``prints`` (int64, a multiple of 64 wide) holds the ``sizes[g]``
    fingerprints of bucket g and then padding. Returns the buckets that have a
    pair, and for each a bit matrix: row i, word j // 64, bit j % 64.
    """
    groups, n = prints.shape
    ones = np.uint64(2**64 - 1)
    bits = np.unpackbits(prints.astype(">i8").view(np.uint8).reshape(groups, n, 8), axis=2)
    bits = np.ascontiguousarray(bits.transpose(2, 0, 1))
    planes = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
    own = bits[..., None]
    # Padding and each member's pair with itself are beyond the radius from the start.
    absent = np.arange(n) >= sizes[:, None]
    beyond = np.packbits(
        absent[:, None, :] | absent[:, :, None] | np.eye(n, dtype=bool), axis=2, bitorder="little"
    ).view(np.uint64)
    size = radius.bit_length()
    # The counters start so that they overflow with the first bit beyond the radius.
    start = (1 << size) - 1 - radius
    count = [np.full_like(beyond, ones if start >> i & 1 else 0) for i in range(size)]
    alive = np.arange(groups)

    def add(carry: np.ndarray, at: int) -> None:
        for i in range(at, size):
            carry, count[i] = count[i] & carry, count[i] ^ carry
        np.bitwise_or(beyond, carry, out=beyond)

    for p in range(0, BITS, 3):
        three = [
            planes[q, :, None, :] ^ (own[q].astype(np.uint64) * ones) for q in range(p, min(p + 3, BITS))
        ]
        if len(three) == 3:  # a carry-save adder turns three planes into a sum and a carry
            a, b, c = three
            either = a ^ b
            add(either ^ c, 0)
            add(a & b | either & c, 1)
        else:
            for plane in three:
                add(plane, 0)
        if p % LOOK_EVERY == 0:  # abandon the buckets whose pairs are all beyond the radius
            near = (beyond != ones).any(axis=(1, 2))
            if not near.all():
                alive, beyond, planes, own = alive[near], beyond[near], planes[:, near], own[:, near]
                count = [c[near] for c in count]
            if not len(alive):
                break
    near = (beyond != ones).any(axis=(1, 2))
    return alive[near], ~beyond[near]


def forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Edges ``(member, first member)`` that connect what the bit matrix ``near`` connects."""
    n, edges = len(near), []
    left = np.zeros(near.shape[1] * 64, np.uint8)
    left[:n] = 1
    todo = np.packbits(left, bitorder="little").view(np.uint64)
    for root in np.flatnonzero(near.any(axis=1)).tolist():
        if not todo[root // 64] >> np.uint64(root % 64) & np.uint64(1):
            continue
        todo[root // 64] &= ~(np.uint64(1) << np.uint64(root % 64))
        stack = [root]
        while stack:
            found = near[stack.pop()] & todo
            if found.any():
                todo &= ~found
                new = np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little")).tolist()
                edges += [(i, root) for i in new]
                stack += new
    return edges


def _links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Edges within the buckets of rows sorted by ``keys``; small buckets share an array."""
    order = np.lexsort((nodes, keys))
    keys, prints, nodes = keys[order], prints[order], nodes[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(np.append(starts, len(keys)))
    widths = -(-sizes // 64) * 64
    for width in np.unique(widths[sizes > 1]).tolist():
        chosen = np.flatnonzero((widths == width) & (sizes > 1))
        together = max(1, PAIRS // width**2)
        for at in range(0, len(chosen), together):
            some = chosen[at : at + together]
            place = np.minimum(starts[some, None] + np.arange(width), len(keys) - 1)
            for g, near in zip(*near_pairs(prints[place], sizes[some], radius)):
                edges = np.array(forest(near))
                yield nodes[place[g][edges]]


def _compare(radius: int):
    """Runs over rows sorted by bucket; a bucket may continue in the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3

        def links(cols):
            for edges in _links(*cols, radius):
                yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["u", "v"])

        for batch in batches:
            cols = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            done = int(np.searchsorted(cols[0], cols[0][-1])) if len(cols[0]) else 0
            held = [c[done:] for c in cols]
            if done:
                yield from links([c[:done] for c in cols])
        if len(held[0]):
            yield from links(held)

    return run


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """Edges ``(u, v)`` that connect all fingerprints within ``radius`` bits of each other.

    ``classes`` has distinct ``fingerprint`` values, each with a ``node`` id. A bucket
    larger than a block is split, and every pair of its blocks is compared.
    """
    values = [F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in bucket_masks(radius)]
    keyed = classes.select("fingerprint", "node", F.posexplode(F.array(*values)).alias("mask", "value"))
    sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("size")).filter("size > 1")
    sizes = sizes.select("mask", "value", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda x: x != part)
    dealt = (
        keyed.join(sizes, ["mask", "value"])
        .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(part)).otherwise(others)))
        .select(
            F.xxhash64("mask", "value", F.least(part, "other"), F.greatest(part, "other")).alias("bucket"),
            "fingerprint",
            "node",
        )
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _compare(radius), "u bigint, v bigint"
    )


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    ``doc_id`` that the document reaches over links of at most ``radius`` differing
    bits, itself included. ``docs`` needs ``doc_id`` (unique) and ``text``; further
    columns are ignored. Empty and null texts share fingerprint 0 and are linked like
    any other. An empty table gives no rows. A row without an id takes the component of equal
    fingerprints, null if there is none.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(fingerprints(docs, words))
    classes = scratch.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    parts = connected_components(near_links(classes.dropna(), radius), scratch)
    named = classes.join(parts, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
