"""Toxicity of whole texts, seen through spelling that hides words.

Writers disguise words by look-alike signs (1d10t), spaced letters (i d i o t) and
repeated letters (idiooot). Such a spelling is a noisy channel: every sign may stand
for itself or for a few letters, at a cost. A Viterbi search finds the letters that a
character language model of the corpus makes most likely. The restored words are then
scored with a lexicon learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.logistic import Logistic, sigmoid

# Most labelled documents that the lexicon and its weights are fitted on.
SAMPLE = 20_000
# The evidence (log-likelihood ratio) that a word of the lexicon needs.
EVIDENCE = 12.0
# Words whose outcome a task remembers before it starts anew.
REMEMBERED = 400_000

# Letters that a sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "*": "aeiou", "#": "h",
}
SIGNS = "".join(LOOKALIKES)
# Those that may also mean nothing.
NOISE = "!|+(<*#"
# Marks that only surround words; others may be a letter's disguise, unless there are many.
EDGES = ".,;:!?\"'()[]{}<>|*#%&-_/\\~^`=+"
MANY = re.compile(r"[$@]{3,}$")
# A look-alike sign, which disguises a word that has letters too, and a letter three times in a row.
SIGN = re.compile(rf"[{re.escape(SIGNS)}]")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
# Three or more single signs, parted by spaces or marks. No sign can part others, so the search never
# has to try a text in several ways.
SPACED = re.compile(r"(?<!\S)[^\s\w]?[^\W_](?:[ .\-_*]{1,2}+(?:[^\W_]|[@$!|+])(?![^\W_])){2,}+")
# A gap between words that are spaced out themselves.
WIDE = re.compile(r" {2}")
# Most letters of a word in a text without spaces, and how much less likely (log probability)
# than the best path one may be whose words count.
LONGEST, NEARLY = 40, 5.0
# Costs (log probabilities) of a letter that is written as another sign, or dropped or doubled.
DISGUISE, REPEAT = -1.0, -0.5

# The model's alphabet: a word edge (or any other sign), a to z, and U+00E0 to U+00FF.
LETTERS = 59
CODES = np.zeros(256, np.int64)
CODES[97:123] = np.arange(1, 27)
CODES[224:256] = np.arange(27, 59)


def code(letter: str) -> int:
    return int(CODES[ord(letter)]) if ord(letter) < 256 else 0


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros(LETTERS**3, np.int64)
        for text in batch.column(0).to_pylist():
            points = np.frombuffer(f"  {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
            letters = np.where(points < 256, CODES[points & 255], 0)
            counts += np.bincount((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["trigram", "n"])


def language_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, ``[first, second, third]``, from every
    text of ``docs``. The result has ``LETTERS ** 3`` cells, whatever the corpus."""
    counts = docs.select(F.col("text").cast("string")).mapInArrow(_count_trigrams, "trigram bigint, n bigint")
    rows = counts.groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(LETTERS**3)
    table[rows["trigram"]] = rows["n"]
    table = table.reshape(LETTERS, LETTERS, LETTERS)
    pairs = table.sum(axis=0) + 0.1
    backed = pairs / pairs.sum(axis=1, keepdims=True)  # the letter after one other
    return np.log((table + 2 * backed) / (table.sum(axis=2, keepdims=True) + 2)).astype(np.float32)


def restore(word: str, model: np.ndarray, parted: bool = False) -> str:
    """The likeliest letters behind a disguised spelling of one word, by Viterbi search.

    A sign stands for itself or for its look-alike letters; a letter written three times
    or more stands for one or two. The states are the last two letters. With ``parted``,
    ``word`` may be several words written as one: the search may place word edges, which
    the result does not show.
    """
    runs = [(sign, len(list(run))) for sign, run in groupby(word)]
    if parted:  # two equal letters may belong to two words
        runs = [r for sign, n in runs for r in ([(sign, 1)] * n if n < 3 else [(sign, n)])]
    # Texts are linked lists of pieces, last one first.
    paths = {(0, 0): (0.0, None)}
    for i, (sign, n) in enumerate(runs):
        readings = [(letter, DISGUISE) for letter in LOOKALIKES.get(sign, "")] or [(sign, 0.0)]
        if sign in NOISE:
            readings.append(("", 2 * DISGUISE * n))
        sizes = [(n, 0.0)] if n < 3 else [(1, 0.0), (2, REPEAT)]
        if parted and i:
            for (a, b), (score, text) in list(paths.items()):
                total = score + float(model[a, b, 0])
                if b and ((b, 0) not in paths or total > paths[b, 0][0]):
                    paths[b, 0] = (total, text)
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            for letter, cost in readings:
                for size, more in sizes if letter else [(1, 0.0)]:
                    x, y, total = a, b, score + cost + more
                    for c in letter * size:
                        z = code(c)
                        total += float(model[x, y, z])
                        x, y = y, z
                    if (x, y) not in after or total > after[x, y][0]:
                        after[x, y] = (total, (text, letter * size))
        paths = after
    text = max(((score + float(model[a, b, 0]), text) for (a, b), (score, text) in paths.items()), key=itemgetter(0))[1]
    pieces = []
    while text:
        text, piece = text
        pieces.append(piece)
    return "".join(reversed(pieces))


def parted_words(letters: str, model: np.ndarray) -> set[str]:
    """The words of a text written without spaces.

    A Viterbi search places the word edges. Letters alone do not tell them for certain
    (mor on), so every word counts that is on a path nearly as likely as the best one.
    """
    n = len(letters)
    own = np.array([0, *map(code, letters), 0])  # an edge around the text
    a, b, c = own[:-2], own[1:-1], own[2:]
    inside = np.append(0, np.cumsum(model[a, b, c], dtype=float))  # of the letter after each one
    first = model[a, 0, b].astype(float)  # a word begins with this letter
    second, last = model[0, b, c].astype(float), model[a, b, 0].astype(float)
    single = model[0, b, 0].astype(float)

    # scores[k - 1, i]: the word of k letters from i on.
    scores = np.full((min(n, LONGEST), n), -np.inf)
    scores[0] = first + single
    for k in range(2, len(scores) + 1):
        i = np.arange(n - k + 1)
        scores[k - 1, i] = first[i] + second[i] + inside[i + k - 1] - inside[i + 1] + last[i + k - 1]
    before, after = np.zeros(n + 1), np.zeros(n + 1)
    for j in range(1, n + 1):
        k = np.arange(1, min(j, len(scores)) + 1)
        before[j] = (before[j - k] + scores[k - 1, j - k]).max()
    for i in range(n - 1, -1, -1):
        k = np.arange(1, min(n - i, len(scores)) + 1)
        after[i] = (scores[k - 1, i] + after[i + k]).max()
    found = set()
    for k in range(1, len(scores) + 1):
        i = np.arange(n - k + 1)
        near = before[i] + scores[k - 1, i] + after[i + k] >= after[0] - NEARLY
        found.update(letters[at : at + k] for at in np.flatnonzero(near).tolist())
    return found


class Restorer(dict):
    """The words that each written word can mean; none for what holds no letter.

    A sign may be a disguise (idi07) or meant as it is (mp3). The letters around it do not
    tell which, so such a word has both readings.
    """

    def __init__(self, model: np.ndarray):
        self.model = model

    def __missing__(self, written: str) -> tuple[str, ...]:
        word = MANY.sub("", written.strip(EDGES)).strip(EDGES)
        readings = [word]
        if SIGN.search(word) and (any(map(str.isalpha, word)) or word.endswith(("$", "@"))):
            readings.append(restore(word, self.model))
        elif DRAWN_OUT.search(word):
            readings = [restore(word, self.model)]
        self[written] = found = tuple(r for r in readings if any(map(str.isalpha, r)))
        return found

    def words(self, text: str | None) -> set[str]:
        """The distinct restored words of a text."""
        if len(self) > REMEMBERED:
            self.clear()
        text = (text or "").lower()
        found = set(chain.from_iterable(map(self.__getitem__, text.split())))
        for spaced in SPACED.findall(text):
            parts = WIDE.split(spaced)
            for part in [spaced, *parts] if len(parts) > 1 else parts:
                found |= self._joined("".join(re.findall(r"[\w@$!|+]", part)))
        return found

    def _joined(self, letters: str) -> set[str]:
        """The word that single signs spell, also without a first or last one that is a word of
        its own, and the words that they spell if there are several."""
        found = {*self[letters], *self[letters[1:]], *self[letters[:-1]]}
        return found | parted_words(restore(letters, self.model, parted=True), self.model) if found else found


@dataclass(frozen=True)
class ToxicityModel:
    language: np.ndarray
    lexicon: dict[str, float]
    final: Logistic
    restorer: Restorer = field(repr=False, default=None)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        restorer = self.restorer or Restorer(self.language)
        hits = ([self.lexicon[w] for w in restorer.words(t) if w in self.lexicon] for t in texts)
        return sigmoid(self.final.margin(np.array([features(h) for h in hits]).reshape(len(texts), 3)))


def features(weights: list[float]) -> list[float]:
    """How many words of the lexicon a text has, and how strong they are."""
    return [float(np.sum(weights)), np.log1p(len(weights)), max(weights, default=0.0)]


def _weight(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    return np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))


def _listed(lexicon: list[str]):
    @F.pandas_udf("array<string>")
    def hits(words: pd.Series) -> pd.Series:
        return pd.Series([[w for w in own if w in wanted] for own in words], dtype=object)

    wanted = set(lexicon)
    return hits


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on every text of ``docs`` (the language model) and at most ``SAMPLE`` rows of
    ``labels`` (``doc_id``, ``toxic`` 0 or 1; null is unlabelled), chosen by a hash.

    A labelled document's own words are counted without it, so that the final weights
    are right for documents that the lexicon has not seen. Without toxic labels every
    text gets the same low score.
    """
    language = language_model(docs)
    known = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    @F.pandas_udf("array<string>")
    def words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(language)
        for texts in batches:
            yield pd.Series([sorted(restorer.words(t)) for t in texts], dtype=object)

    seen = texts.select("toxic", words("text").alias("words")).persist()
    try:
        totals = {r["toxic"]: r["count"] for r in seen.groupBy("toxic").count().collect()}
        all_toxic, all_clean = totals.get(1, 0), totals.get(0, 0)
        if not all_toxic or not all_clean:
            return ToxicityModel(language, {}, Logistic.fit(np.zeros((all_clean, 3)), np.zeros(all_clean)))
        share = all_toxic / (all_toxic + all_clean)
        t, c = F.col("toxic"), F.col("clean")
        spread = lambda x, p: F.when(x > 0, x * F.log(x / (t + c) / p)).otherwise(0.0)
        counts = seen.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
        )
        strong = (
            counts.filter((t > (t + c) * share * 2) & (spread(t, share) + spread(c, 1 - share) >= EVIDENCE))
            .orderBy(F.desc("toxic"), "word").collect()  # among the words of the sample
        )
        lexicon = {r["word"]: (r["toxic"], r["clean"]) for r in strong}
        hits = seen.select("toxic", _listed(list(lexicon))("words").alias("hits")).collect()
    finally:
        seen.unpersist()
    rows, toxic = [], np.array([r["toxic"] for r in hits], float)
    for r in hits:
        own = np.array([lexicon[w] for w in r["hits"]]).reshape(-1, 2) - [r["toxic"], 1 - r["toxic"]]
        rows.append(features(_weight(own[:, 0], own[:, 1], all_toxic, all_clean).tolist()))
    weights = {w: float(_weight(np.array(a), np.array(b), all_toxic, all_clean)) for w, (a, b) in lexicon.items()}
    return ToxicityModel(language, weights, Logistic.fit(np.array(rows), toxic, ridge=0.1))


def toxicity(model: ToxicityModel) -> Column:
    """Probability that the column ``text`` is toxic; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(model.language, model.lexicon, model.final, Restorer(model.language))
        for texts in batches:
            yield pd.Series(own.scores(texts.tolist()), dtype=float)

    return score(F.col("text").cast("string"))
