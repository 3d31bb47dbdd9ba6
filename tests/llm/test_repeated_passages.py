"""Removal of repeated passages against a dictionary of all 13-word windows."""

import random
import re

import numpy as np
import pytest

from ledgerline.llm import repeated_passages as rp

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    first = {}
    texts = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    for doc_id, words in texts:
        if doc_id is not None:
            for i in range(len(words) - 12):
                window = tuple(words[i:i + 13])
                first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - 12):
            if doc_id is not None and first[tuple(words[i:i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def sample_rows():
    """Random words with copied passages of 12 words and more, whole copies and a passage in most rows."""
    random.seed(3)
    rows = []
    for i in range(600):
        words = random.choices(["a", "b", "é", "the", "of", "x y", "z "], k=random.randint(0, 60)) if i % 2 else \
            [str(random.randint(0, 9999)) for _ in range(random.randint(0, 90))]
        if i % 3 == 0:
            at = random.randint(0, len(words))
            words[at:at] = [f"hot{j}" for j in range(16)]
        if rows and i % 4 == 0:
            other = WORD.findall(random.choice(rows)[1] or "")
            start, at = random.randint(0, len(other)), random.randint(0, len(words))
            words[at:at] = other[start:start + random.choice([12, 13, 14, 40])]
        rows.append((random.randint(0, 10**6), random.choice([" ", "\n", " \t", "\r\n"]).join(words)))
    rows += [(random.randint(0, 10**6), random.choice(rows)[1]) for _ in range(60)]
    rows += [(None, rows[0][1]), (2, None), (3, ""), (4, " \n"), rows[5], (rows[6][0], rows[7][1]), (5, "w" * 50_000 + " v" * 30_000),
             (6, "p q " * 500), (7, "x " + "p q " * 300)]
    return rows


@pytest.mark.parametrize("frequent", [False, True])
def test_removal_matches_all_windows(spark, monkeypatch, frequent):
    if frequent:  # every shared start counts as too frequent for one task
        monkeypatch.setattr(rp, "GROUP_ROWS", 1)
    rows = sample_rows()
    table = spark.createDataFrame([(d, t, "old", 0) for d, t in rows], "doc_id long, text string, removed string, row int")
    got = rp.drop_repeated_passages(table.repartition(5)).collect()
    found = [(r["doc_id"], r["n_words"], sum(s["length"] for s in r["removed"]), r["kept_text"]) for r in got]
    assert sorted(found, key=str) == brute_force(rows)


def test_suffixes_of_a_start_stay_together(monkeypatch):
    """Small trees, so that a start spreads over several batches."""
    import pyarrow as pa

    monkeypatch.setattr(rp, "TREE_ROWS", 3)
    text = b" ".join(b"%d" % i for i in range(12))
    rows = [(s, d, 1, 0, 0, text + b" %d" % s, None) for s in range(4) for d in range(7)]
    batches = [pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 2]), rp.SUFFIX)], schema=rp.SUFFIX)
               for i in range(0, len(rows), 2)]
    got = [r for b in rp._search_trees(iter(batches)) for r in b.to_pylist()]
    assert len(got) == 24 and all(r["doc_id"] > 0 and r["repeats"] == 1 for r in got)


def test_word_hashes_see_only_the_word():
    texts = [b"one two", b"", b"two\tone", "é one".encode(), b"  "]
    bounds = np.cumsum([0] + [len(t) for t in texts])
    hashes, text = rp.word_hashes(np.frombuffer(b"".join(texts), np.uint8), bounds)
    assert text.tolist() == [0, 0, 2, 2, 3, 3]
    assert hashes[0] == hashes[3] == hashes[5] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3


def test_empty_table(spark):
    assert rp.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
