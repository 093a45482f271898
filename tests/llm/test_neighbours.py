"""Recall of the graph search against brute force, ties and odd vectors."""

import numpy as np
import pyarrow as pa

from pricelens.llm.neighbours import _introduce, _rounded, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, node int"


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr("pricelens.llm.neighbours.BLOCK_ROWS", 128)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (900, 12)).astype(np.float32)
    vectors[600:900] = vectors[5]  # a third are copies of one vector
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    rows = nearest_vectors(table, table.filter("vec_id % 20 = 0"), 10).collect()
    assert len(rows) == 45 * 10
    hits = 0
    for q in range(0, 900, 20):
        distances = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(axis=1))
        distances[q] = np.inf
        best = np.lexsort((np.arange(900), distances))[:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11)) and q not in [v for _, v, _ in own]
        assert np.allclose([s for _, _, s in own], distances[[v for _, v, _ in own]], rtol=0, atol=1e-12)
        hits += len(set(best) & {v for _, v, _ in own})
    assert hits >= 0.95 * 450
    copies = [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == 620]
    assert copies == [5, *range(600, 609)]


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [1.0]), (8, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found = nearest_vectors(table, table, 3).select("query_id", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(1, 2), (1, 7), (2, 1), (2, 7), (7, 1), (7, 2)]
    assert nearest_vectors(table.limit(0), table, 3).count() == 0


def test_only_pairs_with_a_fresh_member_are_introduced():
    vectors = np.array([[1.0, 0.0], [1.1, 0.0], [1.3, 0.0], [9.0, 9.0]])
    columns = {
        "centre": pa.array([7] * 4),
        "node": pa.array([0, 1, 2, 3]),
        "farthest": pa.array([1.0] * 4, pa.float32()),
        "code": pa.array(_rounded(vectors), pa.binary()),
    }

    def introduced(fresh):
        batch = pa.RecordBatch.from_pydict(columns | {"fresh": pa.array(fresh)})
        return {(r["node"], r["other"]) for out in _introduce([batch]) for r in out.to_pylist()}

    assert introduced([True] * 4) == {(0, 1), (1, 0), (0, 2), (2, 0), (1, 2), (2, 1)}
    assert introduced([False, False, True, False]) == {(0, 2), (2, 0), (1, 2), (2, 1)}
    assert introduced([False] * 4) == set()
