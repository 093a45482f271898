"""Restored spelling, and held-out accuracy of toxicity scores."""

import random
import time

import numpy as np
import pytest

from pricelens.llm.toxicity import SPACED, Restorer, fit_toxicity, language_model, toxicity

BAD = ["idiot", "moron", "worthless", "scum"]


def made_up_texts(n, seed=1):
    """Texts of invented words; every fourth insults. Insults are made up for the test."""
    rng = random.Random(seed)
    parts = ["ta", "ri", "no", "sel", "mi", "ot", "wor", "th", "le", "um"]
    words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(400)]
    for i in range(n):
        text = rng.choices(words, k=rng.choice([20, 60]))
        if i % 4 == 0:
            for bad in rng.sample(BAD, 2):
                text.insert(rng.randrange(len(text)), bad)
        yield i, " ".join(text), i % 4 == 0


@pytest.fixture(scope="module")
def fitted(spark):
    rows = list(made_up_texts(900))
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, score int").repartition(4)
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows if i % 3] + [(7000, None)], "doc_id long, toxic int")
    return docs, labels, fit_toxicity(docs, labels)


def test_held_out_accuracy(fitted):
    docs, _, model = fitted
    scores = docs.filter("doc_id % 3 = 0").select("doc_id", toxicity(model).alias("p")).collect()
    assert len(scores) == 300 and all((r.p >= 0.7) == (r.doc_id % 4 == 0) for r in scores)


def test_disguised_words_are_restored(fitted):
    _, _, model = fitted
    restorer = Restorer(model.language)
    spelled = {
        "1d10t": "idiot", "idiooooot!!": "idiot", "m0r0n": "moron", "you i d i o t there": "idiot",
        "w0rthle$$": "worthless", "S.C.U.M": "scum", "(scum)": "scum", "$cum": "scum", "plain": "plain",
    }  # made up for the test
    assert {s: w for s, w in spelled.items() if w not in restorer.words(s)} == {}
    assert model.scores(["ta ri no 1d10t and m0r0n"])[0] > 0.7


def test_signs_at_the_end_of_a_word(fitted):
    _, _, model = fitted
    restorer = Restorer(model.language)
    spelled = {"idi07": "idiot", "idio7": "idiot", "worthl355": "worthless", "mp3": "mp3", "m0r0n": "moron"}  # made up for the test
    assert {s: w for s, w in spelled.items() if w not in restorer.words(s)} == {}
    assert restorer.words("2024 $5 07:45") == set()
    assert model.scores(["ta ri no idi07 and worthl355"])[0] > 0.7


def test_several_words_spaced_out(spark):
    # Made up for the test.
    lines = ["you are late and an hour is long", "they said you are an idiot", "this moron is on the moon", "more on that later"]
    restorer = Restorer(language_model(spark.createDataFrame([(line,) for line in lines * 50], "text string")))
    spelled = {
        "y o u a r e a n i d i o t": "idiot", "y o u  a r e  a n  i d i o t": "idiot", "so y.o.u.a.r.e.a.n.1.d.1.0.t": "idiot",
        "t h i s m o r o n i s l a t e": "moron", "i d i o t": "idiot",
    }
    assert {s: w for s, w in spelled.items() if w not in restorer.words(s)} == {}
    assert not {"idiot", "moron"} & restorer.words("y o u a r e o n t h e m o o n")


def test_odd_texts(spark, fitted):
    docs, labels, model = fitted
    odd = [None, "", " \n", "\U0001f600 ￿", "1234 5678", "a " * 50_000, "x" * 100_000]
    rows = spark.createDataFrame([(t,) for t in odd], "text string").select(toxicity(model).alias("p")).collect()
    assert len(rows) == len(odd) and all(0 <= r.p < 0.3 for r in rows)
    for some in (labels.limit(0), labels.filter("toxic = 0")):
        assert fit_toxicity(docs.limit(20), some).scores(["idiot"])[0] < 0.6
    empty = docs.limit(0)
    assert empty.select(toxicity(fit_toxicity(empty, labels))).count() == 0


def test_language_model_counts_every_text(spark):
    model = language_model(spark.createDataFrame([("ab ab ac",), (None,)], "text string"))
    assert model.shape == (59, 59, 59) and np.exp(model[0, 1]).sum() == pytest.approx(1, abs=1e-3)
    assert model[0, 1, 2] > model[0, 1, 3] > model[0, 1, 4]


def test_lines_of_marks_take_no_time():
    started = time.perf_counter()
    for line in ("_" * 10_000 + "name", "- _" * 5_000 + "name", "a_" * 5_000 + "name", "x " * 5_000 + "name"):
        SPACED.findall(line)
    assert time.perf_counter() - started < 1
    assert SPACED.findall("an i_d_i_o_t and a f.o.o l") == ["i_d_i_o_t", "a f.o.o l"]
