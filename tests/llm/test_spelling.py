"""Spelling variants against a comparison of every two words."""

import re
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm.spelling import near_later, near_pairs, spelling_variants
from tests.conftest import data_dir

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def direct(docs, least_letters=6, least_count=5, times=5):
    counts = Counter()
    for doc_id, text in docs:
        for run in RUN.findall(text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    # Words one edit apart have a common rest after taking out at most one letter.
    rests = defaultdict(set)
    for w in words:
        for rest in {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}:
            rests[rest].add(w)
    near = {w: set() for w in words}
    for alike in rests.values():
        for w in alike:
            near[w] |= {v for v in alike if one_edit(v, w)}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), form[w] and words[form[w]]))
    return sorted(rows)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abé", max_size=6), unique=True, max_size=40))
def test_scan_finds_exactly_the_words_one_edit_later(words):
    words = sorted(words)
    for i, word in enumerate(words):
        expected = [j for j in range(i + 1, len(words)) if one_edit(word, words[j])]
        assert list(near_later(word, words, i + 1)) == expected


def test_pairs_are_found_once_in_each_direction(spark):
    words = ["abcdef", "abcdeg", "abcdefg", "xabcdef", "bcdefg", "abxdef", "abcdefgh", "bbcdefgh", "zzzzzz"]
    found = near_pairs(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")).select("word", "other")
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_chains_of_forms_and_odd_rows(spark):
    # Made-up words: each is a fifth as common as the next, so forms lead on to the last one.
    texts = [("kitten " * 3 + "kittem " * 25 + "mittem " * 125 + "mïttem " * 625).strip(), None, "", "×÷ short", "kitten KITTEN 日"]
    docs = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "w") for i, t in docs], "doc_id int, text string, word string")
    got = sorted(map(tuple, spelling_variants(df).collect()))
    assert got == direct(docs) and {r[2] for r in got} == {"mïttem"}
    assert spelling_variants(df.limit(0)).count() == 0


def test_whole_table_matches_a_direct_computation(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = sorted(map(tuple, spelling_variants(docs).collect()))
    assert got == direct([(r.doc_id, r.text) for r in docs.collect()])
    assert any(r[1] for r in got)
