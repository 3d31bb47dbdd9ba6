"""Near-duplicate texts and vectors against all pairs of small tables."""

import math
import random

import numpy as np
import pytest

from ledgerline.llm import jaccard_join, links, vector_dedup


def plain_groups(ids, linked):
    """(n_links, smallest reachable id) of every row, by a plain search."""
    found = []
    for i, start in enumerate(ids):
        seen, todo = {i}, [i]
        while todo:
            at = todo.pop()
            new = {j for j in range(len(ids)) if linked[at][j]} - seen
            seen |= new
            todo += new
        found.append((start, sum(linked[i]), min(ids[j] for j in seen)))
    return found


def grams(text):
    words = [w for w in (text or "").lower().replace(".", " ").split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", ".", "one", "One.", "one two", "w1 w2 w3 w4 w5", "w1 w2 w3 w4 w5 w6"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randrange(30, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [texts[10]] * 20


def test_texts_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 3)  # so that groups span several blocks
    texts = made_up_texts()
    ids = [(i * 37) % 1009 for i in range(len(texts))]
    sets = [grams(t) for t in texts]
    linked = [[i != j and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)]
              for i, a in enumerate(sets)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, group string, blocks int").repartition(4)
    got = jaccard_join.near_duplicates(docs).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(plain_groups(ids, linked))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_texts_without_id_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (3, None)]
    got = sorted(map(str, jaccard_join.near_duplicates(spark.createDataFrame(rows, schema)).collect()))
    assert got == sorted([
        "Row(doc_id=None, n_links=0, component_id=None, kept=True)", "Row(doc_id=2, n_links=2, component_id=1, kept=False)",
        "Row(doc_id=1, n_links=2, component_id=1, kept=True)", "Row(doc_id=1, n_links=2, component_id=1, kept=True)",
        "Row(doc_id=3, n_links=0, component_id=3, kept=True)"])
    assert jaccard_join.near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_pairs_are_dropped_only_when_unlikely():
    least = jaccard_join.least_matches(0.8, 1e-6)
    assert list(least) == list(range(16, 129, 16))
    assert 0 < least[16] < 8 and 70 < least[128] < 90


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(1)
    rows = []
    for label in (0, 1, None):
        for _ in range(12):
            base = rng.normal(size=16)
            for spread in (0, 0.1, 0.2, 0.3):
                rows.append(((base + spread * rng.normal(size=16)).astype(np.float32).tolist(), label))
    first = rows[0][0]
    rows += [(first, 0), (first, 1), ([2 * x for x in first], 0), ([0.0] * 16, 0), (None, 0), ([], 0), (first[:8], 0),
             (first[:15] + [None], 0), (first[:15] + [math.nan], 0), (first[:15] + [math.inf], 0)]
    ids = [(i * 41) % 1013 for i in range(len(rows))]

    def cosine(a, b):
        (x, la), (y, lb) = a, b
        if la is None or la != lb or not x or not y or len(x) != len(y) or None in x or None in y:
            return -1
        x, y = np.array(x, float), np.array(y, float)
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return -1
        return x @ y / math.sqrt((x @ x) * (y @ y))

    linked = [[i != j and cosine(a, b) >= 0.93 for j, b in enumerate(rows)] for i, a in enumerate(rows)]
    table = spark.createDataFrame([(i, v, label) for i, (v, label) in zip(ids, rows)],
                                  "vec_id long, embedding array<float>, label int").repartition(3)
    got = vector_dedup.near_duplicate_vectors(table).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(plain_groups(ids, linked))


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(2, 4000, 64))
    y = x + 0.5 * y
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    turned, _, _ = vector_dedup.encode(x)
    _, codes, factors = vector_dedup.encode(y)
    stored = vector_dedup.unpack([c.tobytes() for c in np.packbits(codes > 0, axis=1)], codes.shape[1])
    assert np.array_equal(stored, codes)
    guess, error = vector_dedup.estimate(turned, codes, factors)
    exact = np.einsum("ij,ij->i", x, y)
    off = np.diag(guess) - exact
    assert abs(off.mean()) < 0.005
    assert (np.abs(off) <= error * np.sqrt(1 - exact**2) + 1e-5).all()


def test_empty_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_duplicate_vectors(none).collect() == []


@pytest.mark.parametrize("edges,expected", [
    ([], {}), ([(i, i + 1) for i in range(60)], dict.fromkeys(range(1, 61), 0)),
    ([(5, 3), (3, 9), (7, 7), (20, 10)], {5: 3, 9: 3, 20: 10})])
def test_components(spark, edges, expected):
    got = links.components(spark.createDataFrame(edges, "id long, root long")).collect()
    assert dict(map(tuple, got)) == expected
