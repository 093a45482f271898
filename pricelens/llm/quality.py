"""Document quality by co-training a text view and a metadata view.

Two classifiers see different sides of a document: one only its text, the other only
its language, source and stated length. Both start from the labelled documents. In
each round, each hands all unlabelled documents that it is sure of to the other as
further examples. Their features are computed once and stored; a round reads them a few
times, and only sums for the next step of each regression come back. A last regression on labelled documents held back from both
calibrates the two views and weighs them against each other, so a view that tells
nothing counts for nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.logistic import Logistic, sigmoid
from pricelens.llm.storage import Scratch

# Most labelled documents that the classifiers are fitted on.
SAMPLE = 10_000
# Exchanges of pseudo-labels, and steps of each regression between two of them.
ROUNDS, STEPS = 4, 4
# A view is sure of a document from this probability on.
SURE = 0.98

LANGUAGES, SOURCES, LENGTHS = 16, 64, 20
SCORES = "struct<quality:double,text_quality:double,metadata_quality:double>"


# The text and the metadata side: features of some rows, and models.
Views = tuple[np.ndarray, np.ndarray]
Models = tuple[Logistic, Logistic]


def _class_of_bytes() -> np.ndarray:
    """One row for each kind of byte: lower case, upper case, digit, space, line end,
    sentence mark, other ASCII mark, beyond ASCII."""
    kinds = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"()-?"]
    table = np.zeros((len(kinds) + 2, 256))
    for row, kind in enumerate(kinds):
        table[row, list(kind)] = 1
    table[-1, 128:] = 1
    table[-2] = 1 - table.sum(axis=0)
    return table


KINDS = _class_of_bytes()


def text_features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, and how much words and lines repeat."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = (text or "").split(), (text or "").splitlines()
    n, n_words = max(1, len(data)), max(1, len(words))
    kinds = KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / n
    repeats = sum(map(eq, words, words[1:])) / n_words
    variety = len(set(words)) / n_words**0.8
    tails = len({w[-2:] for w in words}) / n_words**0.5
    lengths = [np.log1p(len(words)), len(data) / n_words, len(set(lines)) / max(1, len(lines))]
    return np.concatenate([kinds, np.sqrt(kinds), [repeats, np.sqrt(repeats), variety, tails], lengths])


def metadata_features(lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Language, source and order of length as indicators; null is a value of its own."""
    out = np.zeros(LANGUAGES + SOURCES + LENGTHS)
    out[zlib.crc32(repr(lang).encode()) % LANGUAGES] = 1
    out[LANGUAGES + zlib.crc32(repr(source).encode()) % SOURCES] = 1
    known = n_chars is not None and n_chars >= 0  # not for a missing number either
    out[LANGUAGES + SOURCES + (min(LENGTHS - 1, 1 + int(np.log2(1 + n_chars))) if known else 0)] = 1
    return out


def loss_sums(model: Logistic, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Loss of the rows under a model, its gradient and its curvature, in one flat array."""
    x = np.column_stack([(features - model.mean) / model.scale, np.ones(len(features))])
    margin = x @ np.append(model.weights, model.constant)
    p = sigmoid(margin)
    loss = (np.logaddexp(0, margin) - labels * margin).sum()
    return np.concatenate([[loss], x.T @ (p - labels), ((x * (p * (1 - p) + 1e-9)[:, None]).T @ x).ravel()])


def taught_sums(views: Views, teachers: Models, pupils: Models) -> np.ndarray:
    """:func:`loss_sums` of either pupil on the rows that the teacher of the other view is sure of."""
    sums = []
    for own, other in ((0, 1), (1, 0)):
        p = sigmoid(teachers[other].margin(views[other]))
        sure = np.maximum(p, 1 - p) >= SURE
        sums.append(loss_sums(pupils[own], views[own][sure], (p[sure] >= 0.5).astype(float)))
    return np.concatenate(sums)


def _stepped(model: Logistic, step: np.ndarray) -> Logistic:
    return replace(model, weights=model.weights - step[:-1], constant=model.constant - step[-1])


def taught(views: Views, labels: np.ndarray, teachers: Models, pool: Callable[[Models, Models], np.ndarray]) -> Models:
    """Both models after some of Newton's steps on the labelled rows and what ``pool`` adds to their sums."""
    best, trials = list(teachers), list(teachers)
    least, steps = [np.inf, np.inf], [None, None]
    for _ in range(STEPS + 1):
        added, at = pool(teachers, tuple(trials)), 0
        for i, trial in enumerate(trials):
            width = len(trial.weights) + 1
            size = 1 + width + width**2
            sums = added[at : at + size] + loss_sums(trial, views[i], labels)
            at += size
            weights, penalty = np.append(trial.weights, trial.constant), np.append(np.ones(width - 1), 1e-6)
            loss = sums[0] + (penalty * weights**2).sum() / 2
            if loss <= least[i]:
                best[i], least[i] = trial, loss
                slope, curve = sums[1 : 1 + width] + penalty * weights, sums[1 + width :].reshape(width, width)
                steps[i] = np.linalg.solve(curve + np.diag(penalty), slope)
            else:
                steps[i] = steps[i] / 2  # the step went too far
            trials[i] = _stepped(best[i], steps[i])
    return tuple(best)


@dataclass(frozen=True)
class QualityModel:
    text: Logistic
    metadata: Logistic
    views: Logistic

    @classmethod
    def fit(
        cls, text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, pool: Callable[[Models, Models], np.ndarray]
    ) -> QualityModel:
        """Every third labelled row is held back for calibration; ``pool`` gives :func:`taught_sums`
        of all unlabelled rows."""
        held = np.arange(len(labels)) % 3 == 0
        sides, own = (text[~held], metadata[~held]), labels[~held]
        models = tuple(Logistic.fit(side, own) for side in sides)
        if 0 < own.sum() < len(own):  # labels of one kind teach nothing
            for _ in range(ROUNDS):
                models = taught(sides, own, models, pool)
        margins = np.column_stack([models[0].margin(text[held]), models[1].margin(metadata[held])])
        return cls(*models, Logistic.fit(margins, labels[held]))

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Combined, text and metadata probability of good quality."""
        margins = np.column_stack([self.text.margin(text), self.metadata.margin(metadata)])
        return sigmoid(np.column_stack([self.views.margin(margins), margins]))


def _views(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    rows = [metadata_features(*r) for r in zip(lang, source, n_chars.astype(object).where(n_chars.notna(), None))]
    return np.stack([text_features(t) for t in text]), np.stack(rows)


COLUMNS = ("text", "lang", "source", "n_chars")


def _inputs() -> list[Column]:
    return [F.col(c).cast("double" if c == "n_chars" else "string") for c in COLUMNS]


def _text_features() -> Column:
    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in text], dtype=object)

    return features(F.col("text").cast("string"))


def _unlabelled_pool(fields: DataFrame, labels: DataFrame) -> Callable[[Models, Models], np.ndarray]:
    """:func:`taught_sums` over all rows of ``fields`` that are not among ``labels``. Their features are
    stored first, so that no text has to move to find out which are labelled."""
    text_width, width = len(text_features("")), LANGUAGES + SOURCES + LENGTHS

    @F.pandas_udf("array<int>")
    def set_indicators(lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.Series:
        known = n_chars.astype(object).where(n_chars.notna(), None)
        return pd.Series([np.flatnonzero(metadata_features(*r)) for r in zip(lang, source, known)], dtype=object)

    scratch = Scratch(fields.sparkSession, "quality")
    every = scratch.keep(fields.select("doc_id", _text_features().alias("f"), set_indicators("lang", "source", "n_chars").alias("m")))
    stored = scratch.keep(every.join(labels, "doc_id", "left_anti").select("f", "m"))

    def sums(teachers: Models, pupils: Models) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(1 + n + n**2 for n in (text_width + 1, width + 1)))
            for batch in batches:
                text = batch.column(0).flatten().to_numpy().reshape(-1, text_width)
                metadata = np.zeros((len(text), width))
                metadata[np.arange(len(text))[:, None], batch.column(1).flatten().to_numpy().reshape(len(text), 3)] = 1
                total += taught_sums((text, metadata), teachers, pupils)
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "value"])

        # One row for each place of the sums, however many documents there are.
        rows = stored.mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        total = np.zeros(sum(1 + n + n**2 for n in (text_width + 1, width + 1)))
        total[rows["place"]] = rows["value"]
        return total

    return sums


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``SAMPLE`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1; null is
    unlabelled), chosen by a hash, and on all documents without a label.

    Nulls in any column count as values of their own, rows that share an id are documents of their
    own, and further columns are ignored. Without labels of both kinds every document gets the same score.
    """
    labels = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    fields = docs.select("doc_id", *[c.alias(n) for c, n in zip(_inputs(), COLUMNS)])
    found = fields.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "lang", "source", "n_chars", _text_features().alias("f")).collect()
    found.sort(key=lambda r: zlib.crc32(str(r["doc_id"]).encode()))
    text = np.array([r["f"] for r in found]).reshape(len(found), len(text_features("")))
    metadata = np.array([metadata_features(r["lang"], r["source"], r["n_chars"]) for r in found])
    metadata = metadata.reshape(len(found), LANGUAGES + SOURCES + LENGTHS)
    known = np.array([r["label"] for r in found], float)
    return QualityModel.fit(text, metadata, known, _unlabelled_pool(fields, labels))


def quality(model: QualityModel) -> Column:
    """A struct of the combined score and that of each view (0 to 1, higher is better), from
    the columns ``text``, ``lang``, ``source`` and ``n_chars``, any of which may be null."""

    @F.pandas_udf(SCORES)
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = ["quality", "text_quality", "metadata_quality"]
            yield pd.DataFrame(model.scores(*_views(*batch)) if len(batch[0]) else np.zeros((0, 3)), columns=names)

    return score(*_inputs())
