"""Exact duplicates against a plain grouping of the texts."""

import hashlib

from ledgerline.llm.exact_dedup import CuckooIndex, exact_duplicates


def digest(i):
    return hashlib.sha256(str(i).encode()).digest()


def test_index_inserts_deletes_and_grows():
    index = CuckooIndex(buckets=2)
    for i in range(5000):
        index.add(digest(i), i)
    assert index.size == 5000 and index.buckets > 1000
    assert all(index.get(digest(i)) == [i, 1] for i in range(5000))
    assert all(index.get(digest(i)) is None for i in range(5000, 9000))
    assert index.remove(digest(7)) and not index.remove(digest(7))
    assert index.get(digest(7)) is None
    index.add(digest(7), 3)
    index.add(digest(7), 9)
    index.add(digest(7), 5)
    assert index.get(digest(7)) == [9, 3]


def test_groups_match_a_plain_grouping(spark):
    texts = [None, "", " ", "a", "a ", "A", "é", "é", "x" * 200_000] + ["hot copy"] * 300 + ["a", "", "é"]
    rows = [(i * 3 % 1000, t, "keep", 1) for i, t in enumerate(texts)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept string, group_size int")
                           .repartition(6)).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def test_missing_and_repeated_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    got = exact_duplicates(spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (None, "b")], schema)).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in got) == [
        ("5", "5", 3, True), ("5", "5", 3, True), ("None", "5", 3, False), ("None", "None", 1, True)]
    assert exact_duplicates(spark.createDataFrame([], schema)).collect() == []
