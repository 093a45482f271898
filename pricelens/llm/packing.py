"""Packing tokenised documents into fixed-length training sequences by vector best-fit.

A piece of a document takes three capacities of a sequence: tokens, one place in
its list of documents, and attention cost (the square of its length). All three
depend on the length alone, so best-fit runs once over the counts of lengths, of
which there are at most as many as tokens in a sequence, however many documents
there are. The outcome says which ranks of each length go into which sequences;
every piece then looks up its own place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.storage import Scratch

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Distinct words whose ids a task remembers before it starts anew.
REMEMBERED = 600_000
# Marks that often follow a word.
MARKS = frozenset(".,;:!?|")
# New words that are tokenised as one text.
LEARNED = 2_000
# Characters of text that are tokenised together.
TOGETHER = 1 << 21
# Pieces that are ranked together within one length.
RANKED = 100_000


class WordIds(dict):
    """Codes of words, and the token ids behind each code.

    The tokenizer drops white space and never joins text across it, so the ids of
    a text are those of its words in turn. Nor does it join letters and marks: a word
    with a mark after it has the ids of both.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer = tokenizer
        self.new: list[str] = []
        self.marked: list[tuple[int, int, int]] = []
        self.flat = np.array([end_id], np.uint32)
        self.begin, self.size = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.next = 1

    def __missing__(self, word: str) -> int:
        # Lower case may add a mark to a letter (\u0130), which then belongs with the next one.
        if word[-1:] in MARKS and word[:-1].isalpha() and word[:-1].lower().isalpha():
            parts = self[word[:-1]], self[word[-1]]
            self[word] = code = self.next
            self.marked.append((code, *parts))
        else:
            self[word] = code = self.next
            self.new.append((code, word))
        self.next += 1
        return code

    def _add(self, codes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.begin[codes] = len(self.flat) + np.cumsum(sizes) - sizes
        self.size[codes] = sizes
        self.flat = np.append(self.flat, ids)

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        sizes = self.size[codes]
        until = np.cumsum(sizes)
        return self.flat[np.arange(sizes.sum()) + np.repeat(self.begin[codes] - until + sizes, sizes)]

    def _learn(self) -> None:
        """Tokenise the new words, many in one text; each id tells where it comes from."""
        more = np.zeros(self.next - len(self.size), np.int64)
        self.begin, self.size = np.append(self.begin, more), np.append(self.size, more)
        codes, ids, sizes = [], [], []
        for at in range(0, len(self.new), LEARNED):
            some, words = zip(*self.new[at : at + LEARNED])
            begins = np.cumsum([0] + [len(w) + 1 for w in words])
            found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            codes += some
            ids += found.ids
            sizes.append(np.bincount(np.searchsorted(begins, places, side="right") - 1, minlength=len(words)))
        if codes:
            self._add(np.array(codes), np.array(ids, np.uint32), np.concatenate(sizes))
        if self.marked:
            code, word, mark = np.array(self.marked).T
            pairs = np.column_stack([word, mark])
            self._add(code, self._gather(pairs.ravel()), self.size[pairs].sum(axis=1))
        self.new, self.marked = [], []

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, followed by the end id."""
        codes, ends = [], []
        for text in texts:
            if "<|" not in text:  # no special token, whose case counts
                text = text.encode("utf-8", "replace").lower().decode()
            codes += map(self.__getitem__, text.replace("\n", " ").split(" "))
            codes.append(0)
            ends.append(len(codes))
        if self.next > len(self.size):
            self._learn()
        codes = np.array(codes, np.int64)
        return np.split(self._gather(codes), np.cumsum(self.size[codes])[np.array(ends) - 1])[:-1]


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``size``.

    ``vocabulary`` is the JSON text of a word-level tokenizer that drops white space.
    Each document is its ids and then ``end_id``; a null text is empty. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary)
        words = WordIds(tokenizer, end_id)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            sizes = np.cumsum([len(t) for t in texts])
            cuts = np.flatnonzero(np.diff(sizes // TOGETHER, prepend=-1)).tolist() + [len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if len(words) > REMEMBERED:
                    words = WordIds(tokenizer, end_id)
                rows = [
                    (doc, at // size, at, min(size, len(ids) - at), ids[at : at + size].astype("<u4").tobytes())
                    for doc, ids in zip(doc_ids[a:b], words.ids(texts[a:b]))
                    for at in range(0, len(ids), size)
                ]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES)


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents, and the sum of squared lengths."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


def demand(length: int) -> np.ndarray:
    return np.array([length, 1, length * length], np.int64)


def best_fit(counts: dict[int, int], capacity: Capacity, rule: str) -> tuple[np.ndarray, int]:
    """Sequences for ``counts[length]`` pieces of each length, longest first.

    Of the sequences that can take a piece under every capacity, it goes to the one
    with the smallest weighted product of demand and residual (``rule`` "product") or
    the smallest weighted norm of what stays free ("norm"); capacities weigh by how
    much of them all pieces need. Sequences with the same free capacities are kept
    as one entry, and equal pieces are placed together.

    Returns rows ``(length, first rank, pieces per sequence, first sequence, tokens
    before)``, and the number of sequences.
    """
    full = capacity.vector()
    weight = sum(n * demand(length) / full for length, n in counts.items())
    weight = weight / weight.sum() if counts else weight
    free, bins, first = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, used = [], 0
    for length in sorted(counts, reverse=True):
        need, left, rank = demand(length), counts[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                if rule == "product":
                    score = (free[fits] / full * (need / full) * weight).sum(axis=1)
                else:
                    score = (((free[fits] - need) / full) ** 2 * weight).sum(axis=1)
                best = fits[np.argmin(score)]
                room, number, start = free[best], bins[best], first[best]
            else:
                best, room, number, start = None, full, left, used
            each = min(left, int((room // need).min()))
            number = min(int(number), left // each)
            places.append((length, rank, each, start, capacity.tokens - room[0]))
            if best is None:
                used += number
            elif number == bins[best]:
                free, bins, first = (np.delete(x, best, axis=0) for x in (free, bins, first))
            else:
                bins[best] -= number
                first[best] += number
            rest = room - each * need
            if rest[0]:
                free, bins, first = np.vstack([free, rest]), np.append(bins, number), np.append(first, start)
            rank += number * each
            left -= number * each
    return np.array(places, np.int64).reshape(-1, 5), used


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to the capacity); other columns stay.
    Pieces of equal length are interchangeable and take their places in the order of a
    hash of their document. Both rules of :func:`best_fit` are tried and the one that
    needs fewer sequences is used. No pieces give no rows.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, _ = min((best_fit(lengths, capacity, rule) for rule in ("norm", "product")), key=lambda x: x[1])
    length, first_rank, each, sequence, before = places.T
    groups = max(1, sum(lengths.values()) // RANKED)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", "_group").count()
    bases = counts.select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("_own", own).join(bases, ["length", "_group"])
    ranked = ranked.withColumn("sequence_id", F.col("_base") + F.col("_own")).withColumn("offset", F.lit(0).cast("bigint"))
    ranked = ranked.select(*pieces.columns, "sequence_id", "offset")
    # One number orders the places by length and then by rank.
    keys = length << 48 | first_rank

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("sequence_id").to_numpy()
            at = order[np.searchsorted(keys[order], size << 48 | rank, side="right") - 1]
            turn = rank - first_rank[at]
            new = {"sequence_id": sequence[at] + turn // each[at], "offset": before[at] + turn % each[at] * size}
            arrays = [pa.array(new[n]) if n in new else batch.column(n) for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    order = np.argsort(keys)
    return ranked.mapInArrow(look_up, ranked.schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: Capacity = Capacity(), end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Returns
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; the checksum is
    of the piece's ids as :func:`token_pieces` gives them.
    """
    pieces = token_pieces(docs, vocabulary, capacity.tokens, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(Scratch(docs.sparkSession, "packing").keep(pieces), capacity)
