"""MinHash groups against a comparison of every two sets."""

import random
import re

import pytest

from pricelens.llm import minhash
from pricelens.llm.minhash import differing_bits, minhash_groups, shingle_sets
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, words=3):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def direct(docs, percent=85):
    sets = {i: shingles(t) for i, t in docs}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, set()).add(i)
    own = {i: i for i in sets}

    def root(i):
        while own[i] != i:
            i = own[i]
        return i

    for i, s in sets.items():
        # Similar sets share one of any part of them that is larger than what may differ.
        few = sorted(s, key=lambda x: len(holders[x]))[: len(s) * (100 - percent) // 100 + 1]
        for j in {j for x in few for j in holders[x]} - {i}:
            common = len(s & sets[j])
            if 100 * common >= percent * (len(s) + len(sets[j]) - common) and root(i) != root(j):
                own[max(root(i), root(j))] = min(root(i), root(j))
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets.items())


def made_up_texts():
    """Groups of copies edited ever more, so that many pairs lie close to the threshold."""
    rng = random.Random(3)
    names = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "One", "one", "one two", "ONE  two", "ünï code word", "x " * 5000, "a b c", "a b c a b c"]
    for size in (30, 120, 120, 700):
        base = rng.choices(names, k=size)
        for edits in range(60):
            copy = list(base)
            for _ in range(edits % 15 * size // 120):
                copy[rng.randrange(size)] = rng.choice(names)
            texts.append(" ".join(copy))
    return texts + texts[20:40]


def test_sets_are_those_of_the_words():
    texts = made_up_texts()
    encoded = [t and t.encode() for t in texts]
    assert [len(s) for s in shingle_sets(encoded, 3)] == [len(shingles(t)) for t in texts]
    together, alone = shingle_sets(encoded, 3), [shingle_sets([t], 3)[0] for t in encoded]
    assert all((a == b).all() for a, b in zip(together, alone))


@pytest.mark.parametrize("block", [2048, 16])
def test_groups_match_a_comparison_of_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", block)
    docs = [(i * 7 % 1009, t) for i, t in enumerate(made_up_texts())]
    df = spark.createDataFrame([(i, t, "c", 0) for i, t in docs], "doc_id int, text string, component string, node int")
    assert sorted(map(tuple, minhash_groups(df).collect())) == direct(docs)


def test_whole_table_matches_a_direct_computation(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    expected = direct([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(map(tuple, minhash_groups(docs).collect())) == expected
    assert any(not r[3] for r in expected)


def test_empty_table_and_repeated_or_missing_ids(spark):
    schema = "doc_id bigint, text string"
    assert minhash_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "lone words here"), (None, None), (9, "d e f"), (4, "d e f")]
    got = minhash_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 1, None, True), (None, 0, None, True), (9, 1, 4, False), (4, 1, 4, True),
    ]))


def test_sketches_allow_for_chance():
    assert differing_bits(1.0) == 0 and differing_bits(0.85) < differing_bits(0.5) < 96
