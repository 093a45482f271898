"""Held-out accuracy of quality scores, and rows with missing values."""

import random

import numpy as np

from pricelens.llm import quality as quality_module
from pricelens.llm.quality import QualityModel, fit_quality, quality, taught_sums

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality int"


def made_up_documents(n):
    """Prose of invented words; every third document is one word said over and over."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.choice([2, 4, 7]))) for _ in range(300)]
    for i in range(n):
        text = " ".join([rng.choice(words)] * 40 if i % 3 == 0 else rng.choices(words, k=40)) + "."
        yield i, text, "en", f"s{i % 5}", len(text), 9


def test_held_out_accuracy_and_missing_values(spark):
    rows = list(made_up_documents(600))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scored = docs.filter("doc_id >= 300").select("doc_id", quality(model).alias("s")).collect()
    assert len(scored) == 300 and all((r.s.quality >= 0.5) == (r.doc_id % 3 > 0) for r in scored)
    odd = [(None, None, None, None, None, None), (1, "", "", "", -5, 1), (2, "a " * 90_000, "xx", None, 10**15, 1)]
    assert all(0 <= r.s.quality <= 1 for r in spark.createDataFrame(odd, SCHEMA).select(quality(model).alias("s")).collect())
    for some in (labels.limit(0), labels.filter("quality = 1")):
        good = docs.limit(5).select(quality(fit_quality(docs, some)).alias("s")).collect()
        assert all(r.s.quality >= 0.5 for r in good)
    empty = docs.limit(0)
    assert empty.select(quality(fit_quality(empty, labels))).count() == 0


def test_views_teach_each_other():
    """Few labels, on documents whose text says little: metadata learns from the text view's
    confident guesses, and the other way round."""
    rng = np.random.default_rng(0)
    truth = rng.integers(0, 2, 3000).astype(float)
    text, metadata = (truth[:, None] * 3 + rng.normal(0, 1, (3000, 4)) for _ in range(2))
    few = slice(0, 24)

    def learned_with(rows):
        return QualityModel.fit(text[few], metadata[few], truth[few], lambda *models: taught_sums((text[rows], metadata[rows]), *models))

    taught, alone = learned_with(slice(24, None)), learned_with(slice(0, 0))
    right = [((m.scores(text, metadata)[:, 2] >= 0.5) == truth).mean() for m in (taught, alone)]
    assert right[0] >= right[1] and right[0] > 0.97


def test_every_unlabelled_document_teaches(spark, monkeypatch):
    """The sums that Spark adds up are those of all rows without a label, beyond the sample's size."""
    monkeypatch.setattr(quality_module, "SAMPLE", 60)
    docs = spark.createDataFrame(list(made_up_documents(400)), SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    seen = []

    def recorded(views, labels, teachers, pool):
        seen.append((teachers, pool(teachers, teachers)))
        return teachers

    monkeypatch.setattr(quality_module, "taught", recorded)
    fit_quality(docs, labels)
    rows = [r for r in docs.collect() if r.doc_id >= 90]
    text = np.stack([quality_module.text_features(r.text) for r in rows])
    metadata = np.stack([quality_module.metadata_features(r.lang, r.source, r.n_chars) for r in rows])
    teachers, sums = seen[0]
    assert np.allclose(sums, taught_sums((text, metadata), teachers, teachers))
