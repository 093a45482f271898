"""Repeated passages removed at byte level, exactly, over a whole corpus.

Every byte goes that is covered by a string of a given length which also starts
earlier in the corpus. Only strings that can repeat are looked at:

1. Each string of that length picks an anchor inside itself, the short gram with
   the smallest hash, so equal strings pick equal anchors. A document becomes
   segments of neighbouring strings with one anchor. Equal segments are copies;
   segments whose anchor occurs in no other segment hold nothing that repeats.
2. Segments that share an anchor but differ meet in one task. A Burrows-Wheeler
   transform of their text yields the common prefixes of neighbouring suffixes by
   breadth-first backward extension, in increasing length, and stops at the length
   asked for: what is left undecided is a repeat.
3. Each document loses the bytes that its repeats cover.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.llm.storage import Scratch

# Bytes of an anchor.
GRAM = 32
# Bytes of text that are worked on at a time.
STEP = 1 << 20
BLOCK = 1 << 21
# An anchor with this many different segments in a sample of so many documents is dealt
# out by whole strings.
SAMPLE, CROWDED = 10_000, 25

POSITION = np.uint64((1 << 22) - 1)
TABLE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
SEGMENT = "anchor bigint, content bigint, doc_id bigint, start bigint, run bigint"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def _joined(doc: np.ndarray, start: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings merged within each document."""
    order = np.lexsort((start, doc))
    doc, start, run = doc[order], start[order], run[order]
    head = np.ones(len(doc), bool)
    head[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + run[:-1])
    first = np.flatnonzero(head)
    return doc[first], start[first], np.add.reduceat(run, first) if len(first) else run


class Segmenter:
    """Cuts texts into segments of strings of ``length`` bytes that share an anchor."""

    def __init__(self, length: int, crowded: np.ndarray):
        self.length, self.crowded = length, crowded
        self.up = _powers(BASE, 2 * STEP + length)
        self.down = _powers(pow(BASE, -1, 2**64), 2 * STEP + length)

    def segments(self, slices: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        """``slices`` are (doc_id, position in the document, bytes). Returns the columns of
        ``SEGMENT``; ``content`` 0 marks strings already known to start earlier."""
        length = self.length
        data = np.frombuffer(b"".join(s[2] for s in slices), np.uint8)
        n = len(data)
        sizes = np.array([len(s[2]) for s in slices])
        part = np.repeat(np.arange(len(slices)), sizes)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(TABLE[data] * self.down[:n], out=sums[1:])
        grams = _mix((sums[GRAM:] - sums[:-GRAM]) * self.up[: n - GRAM + 1])
        places = grams & ~POSITION | np.arange(len(grams), dtype=np.uint64)
        anchors = (_window_minimum(places, length - GRAM + 1) & POSITION).astype(np.int64)
        whole = np.flatnonzero(part[: n - length + 1] == part[length - 1 :])
        anchors = anchors[whole]
        head = np.ones(len(whole), bool)
        head[1:] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1] + 1)
        first = np.flatnonzero(head)
        run = np.diff(np.append(first, len(whole)))
        start, anchor_at = whole[first], anchors[first]
        anchor = grams[anchor_at]
        content = _mix(
            (sums[start + run + length - 1] - sums[start]) * self.up[start]
            + _mix((run << 32 | anchor_at - start).astype(np.uint64))
        )
        busy = np.isin(anchor, self.crowded)
        if busy.any():  # single strings, each dealt by all of its bytes
            at = np.repeat(start[busy] - np.cumsum(run[busy]) + run[busy], run[busy]) + np.arange(run[busy].sum())
            own = _mix((sums[at + length] - sums[at]) * self.up[at])
            check = _mix(grams[at] ^ grams[at + length - GRAM] * TABLE[0])
            start, run = np.append(start[~busy], at), np.append(run[~busy], np.ones(len(at), np.int64))
            anchor, content = np.append(anchor[~busy], own), np.append(content[~busy], check)
        content |= np.uint64(1)
        offsets = np.cumsum(sizes) - sizes
        doc = np.array([s[0] for s in slices], np.int64)[part[start]]
        start = start - offsets[part[start]] + np.array([s[1] for s in slices])[part[start]]
        # Only the first of equal segments needs comparing with other tasks' segments.
        order = np.lexsort((start, doc, content, anchor))
        again = np.zeros(len(order), bool)
        again[1:] = (np.diff(anchor[order]) == 0) & (np.diff(content[order]) == 0)
        known, open_ = order[again], order[~again]
        known_doc, known_start, known_run = _joined(doc[known], start[known], run[known])
        return (
            np.append(anchor[open_], _mix(known_doc.astype(np.uint64))).view(np.int64),
            np.append(content[open_], np.zeros(len(known_doc), np.uint64)).view(np.int64),
            np.append(doc[open_], known_doc),
            np.append(start[open_], known_start),
            np.append(run[open_], known_run),
        )


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in lists of about ``STEP`` bytes; a longer text is cut so that every string of
    ``length`` bytes lies whole in one slice."""
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            for at in range(0, len(text) - length + 1, STEP):
                held.append((doc, at, text[at : at + STEP + length - 1]))
                size += len(held[-1][2])
                if size >= STEP:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _cut(length: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(length, crowded)
        names = ["anchor", "content", "doc_id", "start", "run"]
        for slices in _slices(batches, length):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in segmenter.segments(slices)], names=names)

    return run


def crowded_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Anchors with many different surroundings in a sample of documents.

    The strings at the ends of a very common passage share an anchor with those of
    every other document that holds it. They are dealt out one by one instead. Which
    anchors are listed changes the spread of the work and never the result.
    """
    share = min(1.0, SAMPLE / max(1, texts.count()))
    segments = texts.sample(share, seed=1).mapInArrow(_cut(length, np.zeros(0, np.uint64)), SEGMENT)
    common = segments.filter("content <> 0").groupBy("anchor").count().filter(F.col("count") >= CROWDED)
    rows = common.orderBy(F.desc("count")).limit(SAMPLE).collect()
    return np.array([r["anchor"] for r in rows], np.int64).view(np.uint64)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """The rotations of ``data`` sorted by their first ``depth`` bytes or more."""
    n = len(data)
    key = np.resize(data, n + 7).astype(np.uint64)
    for span in (1, 2, 4):
        key = key[:-span] << np.uint64(8 * span) | key[span:]
    order = np.argsort(key, kind="stable")
    slots, key = np.arange(n), key[order]
    rank, span = np.zeros(n, np.int64), 8
    while True:
        head = np.ones(len(slots), bool)
        head[1:] = key[1:] != key[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))]
        alone = head & np.append(head[1:], True)
        slots = slots[~alone]
        if span >= depth or not len(slots):
            return order
        rows = order[slots]
        key = rank[rows] << 32 | rank[(rows + span) % n]
        inner = np.argsort(key, kind="stable")
        order[slots], key = rows[inner], key[inner]
        span *= 2


def repeats(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted rotations of ``data``, and for each whether it shares ``length`` bytes or
    more with the one before it.

    A pair of neighbours that begin with the same byte shares one byte more than
    their remainders do. So common prefixes of value v, found in round v, decide those
    pairs of value v + 1 whose remainders they part.
    """
    order = suffix_order(data, length)
    before = data[order - 1]
    rest = np.argsort(before, kind="stable")  # slot of each rotation without its first byte
    same = np.zeros(len(data), bool)
    same[1:] = before[rest[1:]] == before[rest[:-1]]
    fresh, undecided = np.flatnonzero(~same), np.flatnonzero(same)
    for _ in range(1, length):
        if not len(fresh) or not len(undecided):
            break
        parted = np.zeros(len(data), np.int32)
        parted[fresh] = 1
        parted = np.cumsum(parted, dtype=np.int32)
        hit = parted[rest[undecided]] > parted[rest[undecided - 1]]
        fresh, undecided = undecided[hit], undecided[~hit]
    shared = np.zeros(len(data), bool)
    shared[undecided] = True
    return order, shared


def later_strings(
    doc: np.ndarray, start: np.ndarray, run: np.ndarray, contents: list[bytes], length: int
) -> tuple[np.ndarray, ...]:
    """Of the strings of some segments, runs ``(doc, start, run)`` of those that another
    of these strings, earlier in the corpus, equals."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    order, shared = repeats(data, length)
    begins = np.cumsum(run + length - 1) - run - length + 1
    segment = np.full(len(data), -1)
    inside = np.repeat(begins - np.cumsum(run) + run, run) + np.arange(run.sum())
    segment[inside] = np.repeat(np.arange(len(run)), run)
    group = np.cumsum(~shared)
    real = segment[order] >= 0
    at, group = order[real], group[real]
    own = segment[at]
    where = start[own] + at - begins[own]
    ranked = np.lexsort((where, doc[own], group))
    later = ranked[1:][np.diff(group[ranked]) == 0]
    return _joined(doc[own[later]], where[later], np.ones(len(later), np.int64))


def _compare(length: int):
    """Runs over segments sorted by anchor, in blocks of whole anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(rows: pa.Table) -> pa.RecordBatch:
            cols = [rows[n].to_numpy() for n in ("doc_id", "start", "run")]
            out = later_strings(*cols, rows["content"].to_pylist(), length)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["doc_id", "start", "run"])

        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK:
                rows = pa.Table.from_batches(held)
                anchors = rows["anchor"].to_numpy()
                done = int(np.searchsorted(anchors, anchors[-1]))
                if done:
                    yield found(rows.slice(0, done))
                    held = rows.slice(done).combine_chunks().to_batches()
                    size = 0
        if size or held:
            rows = pa.Table.from_batches(held)
            if len(rows):
                yield found(rows)

    return run


def _strip(length: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
                text = text.as_py() or b""
                if runs:
                    edges = np.zeros(len(text) + 1, np.int64)
                    np.add.at(edges, [r["start"] for r in runs], 1)
                    np.add.at(edges, [r["start"] + r["run"] + length - 1 for r in runs], -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    removed.append(int(gone.sum()))
                    spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    if whole_characters:
                        text = text.decode("utf-8", "ignore").encode()
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                names=["own", "kept", "n_removed", "n_spans"],
            )

    return run


def remove_repeats(
    docs: DataFrame, length: int = 100, whole_characters: bool = False, carried: Sequence[str] = ()
) -> DataFrame:
    """``(doc_id, kept, n_removed, n_spans)`` and the columns ``carried``: the bytes of every
    row without those covered by a string of ``length`` bytes that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start;
    strings are judged on the input and never cross documents. Rows that share a ``doc_id``
    are documents of their own, in an order that depends on their texts, so one of several
    equal rows keeps its text; rows without a ``doc_id`` come last. ``kept`` is binary, as
    a removed string may begin inside a character; with ``whole_characters`` what is left of
    such characters goes too. ``docs`` needs ``doc_id`` and ``text``; a null text is empty;
    further columns are ignored unless ``carried``.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    rows = docs.select(
        F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), *carried).alias("own"),
        F.col("text").cast("binary").alias("text"),
        F.monotonically_increasing_id().alias("at"),
    )
    # From here on, doc_id is the place of a row in the corpus. It is written out once, as
    # a second computation could number the rows in another way.
    ordered = rows.orderBy(F.col("own.doc_id").asc_nulls_last(), F.xxhash64("text"), "at")
    placed = scratch.keep(ordered.select(F.monotonically_increasing_id().alias("doc_id"), "own", "text"))
    texts = placed.select("doc_id", "text")
    segments = texts.mapInArrow(_cut(length, crowded_anchors(texts, length)), SEGMENT)
    anchor = Window.partitionBy("anchor")
    previous = F.lag("content").over(anchor.orderBy("content", "doc_id", "start"))
    known = (F.col("content") == 0) | F.coalesce(F.col("content") == F.col("previous"), F.lit(False))
    marked = scratch.keep(
        segments.withColumn("previous", previous)
        .withColumn("varied", F.min("content").over(anchor) != F.max("content").over(anchor))
        .withColumn("known", known)
        .filter("known or varied")
        .select("doc_id", "start", "run", F.when(~F.col("known"), F.col("anchor")).alias("anchor"))
    )
    # The texts are shuffled once: both joins below read the same exchange.
    spans = marked.filter("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "run")).alias("spans"))
    content = lambda s: F.struct(
        s["anchor"].alias("anchor"),
        s["start"].alias("start"),
        s["run"].alias("run"),
        F.substring("text", (s["start"] + 1).cast("int"), (s["run"] + length - 1).cast("int")).alias("content"),
    )
    compared = (
        texts.join(spans, "doc_id")
        .select("doc_id", F.explode(F.transform("spans", content)).alias("s"))
        .select("doc_id", "s.*")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "doc_id bigint, start bigint, run bigint")
    )
    runs = (
        marked.filter("anchor is null").select("doc_id", "start", "run").unionByName(compared)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "run")).alias("runs"))
    )
    owners = placed.select("doc_id", "own").join(runs, "doc_id", "left")
    schema = StructType([placed.schema["own"], *StructType.fromDDL("kept binary, n_removed bigint, n_spans bigint")])
    stripped = texts.join(owners, "doc_id").select("own", "text", "runs").mapInArrow(_strip(length, whole_characters), schema)
    return stripped.select("own.doc_id", "kept", "n_removed", "n_spans", *[F.col("own")[c].alias(c) for c in carried])
