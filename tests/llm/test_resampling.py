"""Importance resampling against a direct computation of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from pricelens.llm import resampling
from pricelens.llm.resampling import resample
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text, longest, buckets):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def direct(docs, target, longest=1, buckets=10_000, percent=10, least_words=20):
    found = [(doc_id, *_buckets(text, longest, buckets)) for doc_id, text in docs]
    source = Counter(b for *_, fs in found for b in fs)
    wanted = Counter(b for text in target for b in _buckets(text, longest, buckets)[1])
    s, t = sum(source.values()) + buckets, sum(wanted.values()) + buckets

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))

    rows = {}
    for doc_id, n_words, fs in found:
        weight = sum(map(gain, fs)) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = (n_words, len(fs), weight, score)
    able = sorted((-r[3], i) for i, r in rows.items() if r[0] >= least_words)
    ranks = {i: k for k, (_, i) in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((i, *r, ranks.get(i)) for i, r in rows.items())


# Made-up texts: letters beyond ASCII, odd white space, other signs, nulls, copies.
TEXTS = [
    "Red red RED apples, 12 green-apples ÉTÉ été x", None, "", "!!! ---", "naïve\x00café bar", "red apples " * 30,
    "red apples " * 30, "plum " * 19, "plum " * 20, "日本語 テキスト red_apples",
]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_small_texts_match_a_direct_computation(spark, longest, monkeypatch):
    monkeypatch.setattr(resampling, "STEP", 16)
    monkeypatch.setattr(resampling, "HEAD", 3)
    docs = list(enumerate(TEXTS * 12))
    target = ["green apples and red apples", None, "plum été"]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id int, text string, score int, `rank` string")
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=50)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == direct(docs, target, longest, 50)


def test_whole_tables_match_a_direct_computation(spark):
    docs, target = (spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = direct([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert sorted(map(tuple, resample(docs, target).collect()), key=lambda r: r[0]) == expected


def test_empty_tables_and_repeated_or_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(empty, empty).count() == 0
    rows = [(None, "plum " * 20), (7, "plum " * 20), (7, "plum " * 20), (None, None)]
    got = resample(spark.createDataFrame(rows, empty.schema), empty, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
