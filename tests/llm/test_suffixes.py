"""Removal of repeated byte strings against a direct computation."""

import random

import numpy as np
import pytest

from pricelens.llm import suffixes
from pricelens.llm.suffixes import remove_repeats, repeats


def plain(texts, length):
    """Kept bytes, removed bytes and removed runs of each document, in order of id."""
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans)
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passage, line = fresh(300), fresh(110)
    texts = [fresh(rng.choice([5, 99, 100, 101, 400])) for _ in range(20)]
    texts += [fresh(60) + passage + fresh(70) for _ in range(40)]
    texts += [fresh(20) + passage[50:190] + line + fresh(30) + line for _ in range(10)]
    texts += [texts[22], texts[22], None, "", "x" * 1000, "ab" * 300, "\0" * 250, passage * 3, fresh(9000) * 2]
    texts += [texts[25].replace("a", "b", 1), passage[:99], passage[:100], passage[1:101]]
    ids = rng.sample(range(1000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize("length", [1, 2, 7, 30])
def test_transform_finds_common_prefixes(length):
    rng = np.random.default_rng(length)
    block = rng.integers(97, 100, 60, dtype=np.uint8)
    data = np.concatenate([rng.integers(97, 101, 300, dtype=np.uint8), block, block, [0, 255], block]).astype(np.uint8)
    order, shared = repeats(data, length)
    turned = [np.roll(data, -i)[:length].tobytes() for i in order]
    assert turned == sorted(turned)
    assert shared.tolist() == [i > 0 and turned[i] == turned[i - 1] for i in range(len(turned))]


@pytest.mark.parametrize("step, crowded", [(1 << 20, 25), (700, 5)])
def test_removal_matches_a_direct_computation(spark, monkeypatch, step, crowded):
    monkeypatch.setattr(suffixes, "STEP", step)
    monkeypatch.setattr(suffixes, "BLOCK", 5000)
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    texts = made_up_texts(step)
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in texts.items()], "doc_id long, text string, kept string, run int")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(docs.repartition(6)).collect()}
    assert got == plain(texts, 100)


def test_repeated_rows_and_rows_without_id(spark):
    rng = random.Random(3)
    one, two, three = ("".join(rng.choices("abcdefgh", k=300)) for _ in range(3))
    rows = [(1, one, "a"), (1, one, "b"), (2, "short", "c"), (2, "short", "d"), (3, two, "e"), (3, three, "f")]
    rows += [(None, one, "g"), (None, three[:150] + "new", "h"), (None, None, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(4)
    got = sorted(((r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in remove_repeats(docs).collect()), key=repr)
    want = [(1, one, 0), (1, "", 300), (2, "short", 0), (2, "short", 0), (3, two, 0), (3, three, 0)]
    assert got == sorted([*want, (None, "", 300), (None, "new", 150), (None, "", 0)], key=repr)
    named = remove_repeats(docs, carried=["name"]).collect()
    assert sorted((r.name, r.doc_id) for r in named if r.doc_id) == [(n, i) for i, _, n in rows if i]


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
