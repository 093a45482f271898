"""Importance resampling: draw the documents whose words are closest to a target's.

A feature is a run of consecutive words, and each feature falls into a bucket by its
CRC-32. Two passes over all documents do the work: the first adds up how many features
each bucket holds, in the documents and in the target; the second gives each document the
mean gain of its features, where a bucket's gain is the logarithm of how much more common
it is in the target. Gumbel noise, fixed by the seed and the document's id, turns the
highest scores into a draw without replacement.

Texts repeat few words most of the time. The frequent words of the corpus (the head) are
found first and sent to every task with their CRC states, from which a longer run goes on,
and the frequent pairs with their buckets. Every other feature (the tail) takes its CRC
directly, so the head saves time and changes no bucket.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import Scratch

# Frequent words, and frequent pairs, that every task gets.
HEAD = 20_000
# Distinct words or pairs that a task counts at a time while it looks for frequent ones.
COUNTED = 200_000
# Bytes of text that are split into words at a time.
STEP = 1 << 20
# A-Z in lower case; every other byte that is not part of a word as a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, some at a time: runs of ASCII letters and digits
    and of all characters beyond ASCII, with A-Z in lower case."""
    at = 0
    while at < len(text):
        end = min(at + STEP, len(text))
        while end < len(text) and WORD_BYTES[text[end]] != 32:
            end += 1
        yield text[at:end].translate(WORD_BYTES).split()
        at = end


class WordStates(dict):
    """CRC-32 of frequent words; of any other word when asked for it."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent word pairs; of any other pair when asked for it."""

    def __init__(self, pairs, states: WordStates, buckets: int):
        self.states, self.buckets = states, buckets
        super().__init__((pair, self.__missing__(pair)) for pair in pairs)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class Features:
    """Buckets of all runs of up to ``longest`` words."""

    def __init__(self, head: list[bytes], longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets
        self.states = WordStates((w, crc32(w)) for w in head if b" " not in w)
        self.pairs = PairBuckets((tuple(p.split(b" ")) for p in head if b" " in p), self.states, buckets)

    def of(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """For each block of the text, the number of its words and the buckets of all runs that end in it."""
        held: list[bytes] = []
        for new in word_blocks(text or b""):
            words, old = held + new, len(held)
            states = np.fromiter(map(self.states.__getitem__, new), np.int64, len(new))
            found = [states % self.buckets]
            if self.longest > 1:
                pairs = list(map(self.pairs.__getitem__, zip(words[max(old - 1, 0) :], words[max(old, 1) :])))
                found.append(np.array(pairs, np.int64))
            for n in range(3, self.longest + 1):
                runs = (words[i : i + n] for i in range(max(old - n + 1, 0), len(words) - n + 1))
                tail = [crc32(b" " + b" ".join(run[1:]), self.states[run[0]]) % self.buckets for run in runs]
                found.append(np.array(tail, np.int64))
            yield len(new), np.concatenate(found)
            held = words[len(words) - self.longest + 1 :] if self.longest > 1 else []


def _texts(df: DataFrame) -> DataFrame:
    return df.select(F.col("text").cast("binary").alias("text"))


def frequent_features(docs: DataFrame, longest: int) -> list[bytes]:
    """The most frequent words, and pairs if ``longest`` allows them, at most ``HEAD`` of each.

    Each task counts all its texts and forgets rare features when it holds too many; what it
    forgets only costs time later.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, ...] = (Counter(), Counter())
        for batch in batches:
            for text in batch.column(0):
                for words in word_blocks(text.as_py() or b""):
                    counts[0].update(words)
                    if longest > 1:
                        counts[1].update(zip(words, islice(words, 1, None)))
                    for c in counts:
                        if len(c) > COUNTED:
                            kept = c.most_common(COUNTED // 2)
                            c.clear()
                            c.update(dict(kept))
        for size, c in enumerate(counts, 1):
            some = c.most_common(HEAD)
            names = [w if size == 1 else b" ".join(w) for w, _ in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(some), pa.int32()), pa.array(names, pa.binary()), pa.array([n for _, n in some], pa.int64())],
                names=["size", "feature", "n"],
            )

    counted = _texts(docs).mapInArrow(run, "size int, feature binary, n bigint").groupBy("size", "feature").agg(F.sum("n").alias("n"))
    head: list[bytes] = []
    for size in range(1, min(longest, 2) + 1):
        top = counted.filter(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(HEAD)
        head += [bytes(r.feature) for r in top.select("feature").collect()]
    return head


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in features.of(text.as_py()):
                    totals += np.bincount(found, minlength=features.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(features.buckets, np.int64)
    for r in _texts(texts).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over its share in the
    source, rounded down; every bucket counts one feature more than it has."""
    s, t = source.sum() + len(source), target.sum() + len(target)
    return np.array(
        [math.floor(1000 * math.log((b + 1) * float(s) / ((a + 1) * float(t)))) for a, b in zip(source.tolist(), target.tolist())]
    )


def noise(seed: int, doc_id: int | None) -> int:
    """A document's own Gumbel noise in thousandths, rounded down."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scores(docs: DataFrame, features: Features, gains: np.ndarray, seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = n = total = 0
                for new, found in features.of(text.as_py()):
                    words, n, total = words + new, n + len(found), total + int(gains[found].sum())
                weight = total // n if n else 0
                rows.append((doc_id, words, n, weight, weight + noise(seed, doc_id)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "n_words", "n_features", "weight", "score"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")


def ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``scored`` with a ``rank`` from 1 for the drawn documents, highest score first.

    Scores are whole thousandths, so there are at most some ten thousand of them however many
    documents there are. Their counts say where the draw ends and where each score's ranks begin;
    only documents of equal score, a few in ten thousand, are put in order together.
    """
    long_enough = F.col("n_words") >= least_words
    counts = scored.filter(long_enough).groupBy("score").count().orderBy(F.desc("score")).collect()
    quota = sum(r["count"] for r in counts) * percent // 100
    before, begins = 0, []
    for r in counts:
        if before >= quota:
            break
        begins.append((r["score"], before))
        before += r["count"]
    lowest = begins[-1][0] if begins else None
    drawn = long_enough & (F.col("score") >= F.lit(lowest).cast("bigint"))
    places = scored.sparkSession.createDataFrame(begins, "score bigint, before bigint")
    in_score = Window.partitionBy("score").orderBy("doc_id", "n_features", "weight")
    rank = F.row_number().over(in_score) + F.col("before")
    inside = scored.filter(drawn).join(F.broadcast(places), "score").withColumn("rank", rank.cast("bigint"))
    inside = inside.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank"))).select(*scored.columns, "rank")
    return inside.unionByName(scored.filter(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("bigint")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words towards ``target``.

    Returns every document's ``doc_id``, ``n_words``, ``n_features``, ``weight`` (mean gain of its
    features, in thousandths), ``score`` (weight and noise) and ``rank``: 1, 2, 3... for the drawn
    ones by falling score, ties to the smaller id, null for the others. ``docs`` needs ``doc_id`` and
    ``text``, ``target`` needs ``text``; further columns are ignored, whatever their names.

    Null and empty texts have no features and weight 0. Rows that share an id are documents of
    their own with equal noise; a null id is treated as an empty one. Empty tables give no rows, and an
    empty target weighs every bucket by its rarity.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    features = Features(frequent_features(docs, longest), longest, buckets)
    gains = bucket_gains(bucket_totals(docs, features), bucket_totals(target, features))
    return ranked(scratch.keep(scores(docs, features, gains, seed)), percent, least_words)
