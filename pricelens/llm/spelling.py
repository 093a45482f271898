"""Spelling variants: words one edit apart, each led to its most common form.

The words of all documents are counted, with a few deliberate misspellings planted in them
(see :func:`word_counts`), so that a run also shows how well misspellings are led back.

Two words one edit apart share their first half, or their last half read backwards. Words
are grouped by either half and each group is sorted. For every word, the sorted list after it
is scanned with an edit matrix of three diagonals: rows are kept for the prefix that a word
shares with the one before it, and where a prefix is already more than one edit away, all words
that begin with it are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import Scratch

# Distinct words that a task holds before it passes their counts on.
COUNTED = 200_000
# Latin-1 bytes: A-Z in lower case, other letters as they are, everything else as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# Hashes that this number divides mark the runs that lose a letter.
MISSPELT = 199
# Sorts after every word that begins like the text before it.
LAST = "\U0010ffff"


def document_words(doc_id: int | None, text: str | None) -> Iterator[tuple[str, int]]:
    """The words of a text with their counts; a run whose hash with the document's id is
    divisible by ``MISSPELT`` has lost the letter that the hash points to."""
    # Characters beyond Latin-1 become one question mark each, so a byte is a code point.
    runs = (text or "").encode("latin-1", "replace").translate(LETTERS).split()
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in Counter(runs).items():
        word = run.decode("latin-1")
        h = crc32(run if run.isascii() else word.encode(), start)
        if h % MISSPELT == 0:
            at = h % len(word)
            word = word[:at] + word[at + 1 :]
        yield word, n


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``(word, n)`` of all words with enough letters and occurrences over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word, n in document_words(doc_id, text.as_py()):
                    if len(word) >= least_letters:
                        counts[word] += n
                if len(counts) > COUNTED:
                    yield passed_on()
        yield passed_on()

    counted = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def near_later(word: str, words: list[str], at: int) -> Iterator[int]:
    """Places from ``at`` on in the sorted ``words`` of those exactly one edit from ``word``.

    ``rows[d]`` holds the edits between a candidate's first d letters and the first d - 1, d and
    d + 1 letters of ``word``; anything above one edit counts as two.
    """
    size, before = len(word), ""
    rows = [(2, 0, 1)]
    while at < len(words):
        other = words[at]
        depth, shared = 0, min(len(rows) - 1, len(other))
        while depth < shared and other[depth] == before[depth]:
            depth += 1
        del rows[depth + 1 :]
        before = other
        low, middle, high = rows[depth]
        while depth < len(other):
            letter = other[depth]
            # Letters of the word at depth - 1, depth and depth + 1, if it has them.
            new_low = min(low + (0 < depth <= size and word[depth - 1] != letter), middle + 1, 2) if depth <= size else 2
            new_middle = min(middle + (word[depth] != letter), high + 1, new_low + 1, 2) if depth < size else 2
            new_high = min(high + (word[depth + 1] != letter), new_middle + 1, 2) if depth + 1 < size else 2
            low, middle, high = new_low, new_middle, new_high
            depth += 1
            rows.append((low, middle, high))
            if low > 1 and middle > 1 and high > 1:
                at = bisect_left(words, other[:depth] + LAST, at)
                break
        else:
            edits = {1: low, 0: middle, -1: high}.get(depth - size, 2)
            if edits == 1:
                yield at
            at += 1


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all words exactly one edit apart, in both directions.

    A pair whose shorter word has m letters shares its first m // 2 letters or its last
    m - m // 2, so each word enters the groups of its own length and of one less.
    """
    length = F.length("word")
    groups = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        groups.append(F.struct(F.lit(False).alias("backwards"), shorter.alias("shorter"), F.substring("word", F.lit(1), half).alias("part")))
        rest = F.reverse(F.substring("word", length - (shorter - half) + 1, shorter - half))
        groups.append(F.struct(F.lit(True).alias("backwards"), shorter.alias("shorter"), rest.alias("part")))
    keyed = words.select(F.explode(F.array(*groups)).alias("key"), "word", "n").select("key.*", "word", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[str, int, str, int]] = []

        def passed_on() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*found)] or [[]] * 4
            kinds = [pa.string(), pa.int64()] * 2
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n", "other", "other_n"])

        for (backwards, shorter, _), members in groupby(rows, key=lambda r: r[:3]):
            # Within a group, the sorted list is read in the direction of the shared half.
            group = sorted((w[::-1] if backwards else w, n) for *_, w, n in members)
            names = [w for w, _ in group]
            half = shorter // 2
            for i, (word, n) in enumerate(group):
                for j in near_later(word, names, i + 1):
                    a, b = (word[::-1], names[j][::-1]) if backwards else (word, names[j])
                    # Pairs of longer words belong to the next group; pairs that also share the
                    # first half were found by it.
                    if min(len(a), len(b)) == shorter and not (backwards and a[:half] == b[:half]):
                        found += [(a, n, b, group[j][1]), (b, group[j][1], a, n)]
                if len(found) > COUNTED:
                    yield passed_on()
        yield passed_on()

    keys = ["backwards", "shorter", "part"]
    dealt = keyed.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "word string, n bigint, other string, other_n bigint")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word with the more common spelling that it is a variant of.

    Returns ``word``, its count ``n``, the number ``n_near`` of words one edit away, ``form`` (the
    most common of them, ties to the first in code-point order, if at least ``times`` as common
    as the word, else null) with its count ``form_n``, and ``root``, the last form that is reached by
    going from form to form. ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.

    Null and empty texts have no words. Rows that share an id each count. A null id is treated as an
    empty one. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.keep(word_counts(docs, least_letters, least_count))
    # The smallest of (-count, word) is the most common word and the first of equals.
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.minus") >= times * F.col("n")
    forms = scratch.keep(
        words.join(near, "word", "left").select(
            "word",
            F.when(leads, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(leads, -F.col("best.minus")).alias("form_n"),
        )
    )
    # Counts grow along the forms, so the way ends; each step doubles how far a word has come.
    roots = scratch.keep(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = scratch.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
