"""SimHash groups against a direct computation on small documents."""

import random

import numpy as np
import pytest
import xxhash

from pricelens.llm.components import connected_components
from pricelens.llm.hashing import xxh64
from pricelens.llm.simhash import bucket_masks, forest, near_pairs, simhash_groups, text_fingerprints
from pricelens.llm.storage import Scratch


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """The smallest id reachable over links, by repeated relabelling."""
    own = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and own[j] < own[i]:
                    own[i], changed = own[j], True
    return own


def made_up_texts():
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "ÄRGER", "delta", "x", "über", "longer-word-than-eight", "7"]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 4, 5, 40, 300]))) for _ in range(25)]
    near = [b.replace("alpha", "omega", 1) for b in base] + [b + " tail" for b in base]
    odd = [None, "", " \t\n", "one", "ONE", "one two", "a  b\tc\r\nd", "a b c d", "\x1c a", "w " * 3000]
    return base + near + odd + base[:5]


def test_hash_matches_the_library():
    data = np.random.default_rng(1).integers(0, 256, 400, dtype=np.uint8)
    starts, lengths = np.arange(200), np.arange(200) % 130
    want = [xxhash.xxh64_intdigest(data[s : s + n].tobytes(), seed=42) for s, n in zip(starts, lengths)]
    assert xxh64(data, starts, lengths, 42).tolist() == want


def test_fingerprints_match_a_direct_computation():
    texts = made_up_texts()
    got = text_fingerprints([t.encode() if t is not None else None for t in texts], 4)
    assert [int(g) % 2**64 for g in got] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("n", [2, 63, 64, 65, 200])
@pytest.mark.parametrize("radius", [0, 1, 4, 6])
def test_bit_planes_find_every_near_pair(n, radius):
    rng = np.random.default_rng(n)
    prints = rng.integers(0, 1 << 60, n)
    prints[n // 2 :] = prints[: n - n // 2] ^ (1 << rng.integers(0, 40, n - n // 2)) * rng.integers(1, 8, n - n // 2)
    padded = np.zeros((2, -(-n // 64) * 64), np.int64)
    padded[1, :n] = prints
    alive, near = near_pairs(padded, np.array([1, n]), radius)
    want = np.bitwise_count(prints[:, None] ^ prints) <= radius
    np.fill_diagonal(want, False)
    got = np.zeros_like(want)
    for bits in near:
        got = np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little")[:n, :n].astype(bool)
    assert (got == want).all() and list(alive) == [1] * bool(want.any())
    if want.any():
        assert all(a != b for a, b in forest(near[0]))


@pytest.mark.parametrize("radius", [0, 1, 4, 6])
def test_near_fingerprints_share_a_bucket(radius):
    rng = random.Random(radius)
    masks = bucket_masks(radius)
    for _ in range(2000):
        changed = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not mask % 2**64 & changed for mask in masks)
    assert min((mask % 2**64).bit_count() for mask in masks) >= 2 * (64 // (radius + 2))


@pytest.mark.parametrize("block", [64, 1024])
def test_groups_match_a_direct_computation(spark, monkeypatch, block):
    monkeypatch.setattr("pricelens.llm.simhash.BLOCK", block)
    texts = made_up_texts()
    rows = [(i * 7 % 101, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, node int").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    own = plain_components(prints, 4)
    assert got == {i: (f"{prints[i]:016x}", own[i]) for i in prints}


def test_many_small_buckets_are_compared_together():
    rng = np.random.default_rng(3)
    prints = np.tile(rng.integers(0, 1 << 60, (300, 1)), 64) ^ (1 << rng.integers(0, 60, (300, 64)))
    alive, near = near_pairs(prints, np.full(300, 20), 4)
    assert len(alive) == 300 and np.bitwise_count(near).sum(axis=(1, 2)).tolist() == [20 * 19] * 300


def test_no_documents(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(900, 999)] + [(5, 5), (7, 3)]
    frame = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(frame, Scratch(spark, "test")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 900 for i in [*range(900, 999), 1000]}
