"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

An Aho-Corasick automaton holds all pieces. One pass over a text reports every piece
that ends at each position, the longest first and then along the output links, and a
Viterbi search keeps the best total score up to each position. Characters that no
piece covers become byte pieces, so decoding gives back the exact text.

Scores are log probabilities. A vocabulary built by merges has the order of the merges in
their place; the more frequent a piece, the earlier its merge, so probabilities follow from
that order by the Zipf-Mandelbrot law. The ids are valid for such a vocabulary, but
they are the likeliest pieces and not always those that replaying the merges would give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# The Zipf-Mandelbrot law's offset: the most frequent pieces are about equally frequent, as
# longer pieces take over many of their places.
RANK_OFFSET = 100
# How much worse than the worst piece a character in bytes scores.
BYTES_PENALTY = 10.0
# Words whose pieces a task remembers before it starts anew.
REMEMBERED = 300_000
# Documents that are encoded together.
TOGETHER = 500
# Words with the spaces before them, and line ends.
UNITS = re.compile(r" *[^ \n]+| +|\n")
CUT = "\x01"


def units(text: str) -> list[str]:
    """The parts of ``text`` that ``UNITS`` matches; replacing and splitting finds them much
    faster where no two spaces meet."""
    if "  " in text or CUT in text:
        return UNITS.findall(text)
    return text.replace(" ", f"{CUT} ").replace("\n", f"{CUT}\n{CUT}").split(CUT)


def log_probabilities(scores: list[float]) -> list[float]:
    """Scores of all pieces as log probabilities. Whole numbers are the order of merges, the
    first one highest; other scores are log probabilities already."""
    if not all(float(score).is_integer() for score in scores):
        return scores
    rank = np.empty(len(scores))
    rank[np.argsort(-np.array(scores), kind="stable")] = np.arange(len(scores))
    share = 1 / (rank + RANK_OFFSET)
    return np.log(share / share.sum()).tolist()


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: text, score and id of its ordinary pieces, and the ids of the 256 bytes.
    Pieces hold spaces as such."""

    ordinary: tuple[tuple[str, float, int], ...]
    bytes: tuple[int, ...]

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file that has a piece for every byte."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        own = [i for i in ids if i not in special]
        scores = log_probabilities([model.get_score(i) for i in own])
        ordinary = tuple((model.id_to_piece(i).replace("▁", " "), score, i) for i, score in zip(own, scores))
        return cls(ordinary, tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))


class Encoder(dict):
    """Ids of each unit of text. Units are words if no piece reaches from one to the next,
    else whole texts."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton()
        for text, score, piece in pieces.ordinary:
            self.automaton.add_word(text, (len(text), score, piece))
        self.automaton.make_automaton()
        self.sizes = {piece: len(text) for text, _, piece in pieces.ordinary}
        self.worst = min(score for _, score, _ in pieces.ordinary) - BYTES_PENALTY
        self.parted = not any(" " in p.lstrip(" ") or "\n" in p for p, _, _ in pieces.ordinary)

    def __missing__(self, unit: str) -> tuple[int, ...]:
        self[unit] = ids = tuple(self.best(unit))
        return ids

    def best(self, text: str) -> list[int]:
        """Ids of the pieces with the highest total score; of equal ones, those with the
        longest last piece."""
        score, last, worst = [0.0], [-1], self.worst
        for end, (size, own, piece) in self.automaton.iter(text):
            while len(score) < end + 2:  # until a piece fits, a character is in bytes
                score.append(score[-1] + worst)
                last.append(-1)
            total = score[end + 1 - size] + own
            if total > score[-1]:
                score[-1], last[-1] = total, piece
        last += [-1] * (len(text) + 1 - len(last))
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece < 0:
                ids += [self.pieces.bytes[b] for b in reversed(text[at - 1].encode("utf-8", "replace"))]
                at -= 1
            else:
                ids.append(piece)
                at -= self.sizes[piece]
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text with a space put before it; a null or empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self) > REMEMBERED:
            self.clear()
        if not self.parted:
            return np.array(self.best(f" {text}"), np.int32)
        return np.fromiter(chain.from_iterable(map(self.__getitem__, units(f" {text}"))), np.int32)


def encode(pieces: Pieces, text: Column) -> Column:
    """Piece ids of a text column; null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(pieces)
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return run(text.cast("string"))


class Decoder:
    """Texts behind piece ids. Ids of special pieces have none."""

    def __init__(self, pieces: Pieces):
        content = {piece: text.encode() for text, _, piece in pieces.ordinary}
        content |= {piece: bytes([b]) for b, piece in enumerate(pieces.bytes)}
        parts = [content.get(i, b"") for i in range(max(content) + 1)]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.size = np.array([len(p) for p in parts])
        self.begin = np.cumsum(self.size) - self.size

    def text(self, ids: np.ndarray) -> str:
        ids = np.asarray(ids, np.int64)
        ids = ids[(ids >= 0) & (ids < len(self.size))]
        size = self.size[ids]
        at = np.repeat(self.begin[ids] - np.cumsum(size) + size, size)
        return self.data[at + np.arange(len(at))].tobytes()[1:].decode("utf-8", "replace")


def decode(pieces: Pieces, ids: Column) -> Column:
    """The text of a column of piece ids; null has no text."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(pieces)
        for rows in batches:
            yield pd.Series([None if r is None else decoder.text(r) for r in rows], dtype=object)

    return run(ids)


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``(doc_id, ids, round_trip)``: the ids of every document, and whether decoding them
    gives back its text (a null text counts as empty). One worker does both, a few
    documents at a time, which keeps whole texts in little memory. Every row of ``docs`` gives
    one row, repeated ones and those without a ``doc_id`` too; further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(pieces), Decoder(pieces)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                texts = [t or "" for t in some.column(1).to_pylist()]
                ids = [encoder.encode(t) for t in texts]
                ends = pa.array(np.cumsum([0] + [len(i) for i in ids]), pa.int32())
                same = pa.array([decoder.text(i) == t for i, t in zip(ids, texts)], pa.bool_())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([some.column(0), lists, same], names=["doc_id", "ids", "round_trip"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, ids array<int>, round_trip boolean")
