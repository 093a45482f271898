"""Tokenising, cutting and packing documents."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm.packing import Capacity, best_fit, pack, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_those_of_the_tokenizer_and_sequences_are_full(spark):
    rng = random.Random(4)
    words = ["Straße", "ÉTÉ", "don't", "don't!!", "x" * 40, "12345", "日本語", "á", "́b", "<|endoftext|>", "ΟΔΟΣ", "İ.", "Aİ!", "İ"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 80, 900]))) for _ in range(60)]
    texts += [None, "", " \n\t ", "a\xa0b\x85c d  e", texts[0], "word " * 9000, "ΟΔΟΣ\nΣ ς"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs.repartition(3), open(PATH).read()).collect()
    tokenizer, pieces, bins = Tokenizer.from_file(PATH), {}, defaultdict(list)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for n, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            pieces[i, n] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == pieces
    assert len(rows) == len(pieces)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(bins) <= -(-sum(n for _, n, _ in pieces.values()) // 4096) + 1


@pytest.mark.parametrize("rule", ["norm", "product"])
def test_every_capacity_holds(rule):
    rng = random.Random(1)
    lengths = [min(100, int(rng.expovariate(0.05)) + 1) for _ in range(3000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    capacity = Capacity(100, 6, 6000)
    if max(lengths) ** 2 > 6000:
        with pytest.raises(ValueError):
            best_fit(counts, capacity, rule)
    counts = {n: c for n, c in counts.items() if n <= 77}
    places, used = best_fit(counts, capacity, rule)
    bins = defaultdict(list)
    for length, first, each, start, _ in places.tolist():
        later = [p[1] for p in places.tolist() if p[0] == length and p[1] > first]
        for rank in range(first, min(later, default=counts[length])):
            bins[start + (rank - first) // each].append(length)
    assert sorted(n for b in bins.values() for n in b) == sorted(n for n, c in counts.items() for _ in range(c))
    assert len(bins) == used
    assert all(sum(b) <= 100 and len(b) <= 6 and sum(n * n for n in b) <= 6000 for b in bins.values())


def test_many_equal_pieces_are_ranked_in_groups(spark, monkeypatch):
    monkeypatch.setattr("pricelens.llm.packing.RANKED", 50)
    pieces = spark.range(1000).selectExpr("id as doc_id", "0 as piece", "if(id % 3 = 0, 7L, 1L) as length")
    rows = pack(pieces, Capacity(10, 10, 100)).collect()
    taken = {(r.sequence_id, t) for r in rows for t in range(r.offset, r.offset + r.length)}
    assert len(taken) == sum(r.length for r in rows) and max(t for _, t in taken) < 10
    assert pack(pieces.limit(0)).count() == 0
