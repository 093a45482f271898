"""Best segmentation against a plain search over all, and the round trip."""

import os
import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricelens.llm.pieces import Encoder, Pieces, decode, encode, encode_documents, log_probabilities
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_score(text, pieces, worst):
    known = {p: s for p, s, _ in pieces.ordinary}

    @cache
    def upto(n):
        ways = [upto(n - k) + known[text[n - k : n]] for k in range(1, min(n, 20) + 1) if text[n - k : n] in known]
        return max([*ways, upto(n - 1) + worst]) if n else 0.0

    return upto(len(text))


@pytest.mark.parametrize("joined", [False, True])
def test_segmentation_has_the_best_score(joined):
    more = (("b a", -1.5, 900),) if joined else ()
    words = [("a", -2.0), ("b", -2.5), ("ab", -3.0), ("ba", -4.0), ("aba", -4.5), (" ", -1.0), (" a", -2.0), (" ab", -9.0), ("bb", -6.0)]
    pieces = Pieces(tuple((p, s, 300 + i) for i, (p, s) in enumerate(words)) + more, tuple(range(256)))
    encoder, rng = Encoder(pieces), random.Random(2)
    scores = {i: s for _, s, i in pieces.ordinary}
    for _ in range(300):
        text = "".join(rng.choices("aaabbb c\n", k=rng.choice([1, 3, 12])))
        ids = encoder.encode(text).tolist()
        total = sum(scores.get(i, encoder.worst) for i in ids)
        assert total == pytest.approx(best_score(f" {text}", pieces, encoder.worst)), text


def test_decoding_gives_back_the_text(spark):
    texts = ["Hello  world ", " a", "▁ is not a space", "línea\r\n\n日本語 \U0001f600\x00", "", None, "x" * 50_000, "a b " * 30_000, "\n", " "]
    pieces = Pieces.load(PATH)
    table = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = table.select("doc_id", encode(pieces, F.col("text")).alias("p")).withColumn("back", decode(pieces, F.col("p"))).collect()
    assert [r.back for r in sorted(rows, key=lambda r: r.doc_id)] == [t or "" for t in texts]
    assert len(rows[0].p) < len(texts[0]) and table.limit(0).select(encode(pieces, F.col("text"))).count() == 0
    whole = {r.doc_id: r for r in encode_documents(table, pieces).collect()}
    assert {i: r.ids for i, r in whole.items()} == {r.doc_id: r.p for r in rows}
    assert all(r.round_trip for r in whole.values())
    assert encode_documents(table.limit(0), pieces).count() == 0


def test_the_order_of_merges_gives_probabilities():
    found = np.exp(log_probabilities([-3.0, -1.0, -2.0, -1e9]))
    assert found.sum() == pytest.approx(1) and np.argsort(-found).tolist() == [1, 2, 0, 3]
    assert log_probabilities([-3.5, -1.0]) == [-3.5, -1.0]


def test_likely_pieces_are_no_more_than_replayed_merges(spark):
    texts = [r.text for r in spark.read.parquet(f"{data_dir()}/documents.parquet").select("text").collect() if r.text]
    encoder = Encoder(Pieces.load(PATH))
    merged = SentencePieceProcessor(model_file=PATH).encode(texts, num_threads=4)
    assert sum(len(encoder.encode(t)) for t in texts) <= sum(map(len, merged))
