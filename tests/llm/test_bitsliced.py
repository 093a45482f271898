"""Top-k search against a direct computation."""

import math

import numpy as np
import pytest

from pricelens.llm.bitsliced import inner_products, quantise, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score int"


def plain(rows, queries, k):
    def whole(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(256 * float(np.float32(x))) for x in v]

    clean = {i: whole(v) for i, v, _ in rows if whole(v) is not None}
    out = {}
    for q in queries:
        if q in clean:
            scored = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items() if i != q)
            out |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("block", [64, 4096])
def test_search_matches_a_direct_computation(spark, monkeypatch, block):
    monkeypatch.setattr("pricelens.llm.bitsliced.BLOCK_ROWS", block)
    monkeypatch.setattr("pricelens.llm.bitsliced.BLOCK_QUERIES", 16)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.3, 9).tolist(), 0) for i in range(230)]
    rows += [(300 + i, rows[i % 3][1], 0) for i in range(60)]  # repeated vectors tie
    rows += [(400, None, 0), (402, [1.0, None], 0), (404, [float("nan")] * 9, 0), (406, [float("inf")], 0)]
    rows += [(408, [0.0] * 9, 0), (410, [5000.0, -3.0], 0), (412, [], 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = top_inner_products(table, table.filter("vec_id % 10 = 0 or vec_id > 399"), 5).collect()
    want = plain(rows, [i for i, *_ in rows if i % 10 == 0 or i > 399], 5)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0], 0), (2, [-1.0], 0)], SCHEMA)
    assert [tuple(r) for r in top_inner_products(table, table.filter("vec_id = 1"), 5).collect()] == [(1, 1, 2, -65536)]
    assert top_inner_products(table.limit(0), table, 5).count() == 0


def test_large_components_count_in_full(spark):
    table = spark.createDataFrame([(1, [300000.0, 1.0], 0), (2, [300000.0, 0.0], 0), (3, [-4e6, 0.5], 0)], SCHEMA)
    got = {(r.query_id, r.vec_id): r.score for r in top_inner_products(table, table, 5).collect()}
    assert got[1, 2] == 76800000**2 and got[1, 3] == -76800000 * 1024000000 + 256 * 128


def test_what_does_not_fit_is_an_error():
    with pytest.raises(OverflowError):
        quantise(np.array([[1e17]]), 256)
    with pytest.raises(OverflowError):
        inner_products(np.array([[1 << 40]]), np.array([[1 << 40]]))
