"""Prefix trie against a plain dictionary of all openings."""

import hashlib
import random

from ledgerline.llm import prefix_trie as trie


def test_tree_layouts_grow_and_keep_order():
    random.seed(1)
    tree, expected = trie.RadixTree(), {}
    for i in range(4000):
        key = bytes(random.choices(range(256), k=random.choice([0, 1, 2]))) + b"same tail" * random.randint(0, 2)
        if i % 10 == 0:
            key = b"\x07" + bytes([i // 10 % 40])
        tree.add(key, i)
        expected.setdefault(key, []).append(i)
    found, sizes = {}, set()

    def walk(node, path):
        sizes.add(node.size)
        if node.ends:
            found[path + node.prefix] = node.ends
        for child in node.children():
            assert node.child(child.prefix[0]) is child
            walk(child, path + node.prefix)

    walk(tree.root, b"")
    assert found == expected and sizes == {4, 16, 48, 256}


def brute_force(conversations):
    """Rows of the trie from lists of (role, text) by conversation id, repeated ids allowed."""
    members, ends = {}, {}
    for conv_id, turns in conversations:
        turns = [(r or "", t or "") for r, t in turns]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {}
    for opening in members:
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    rows, sums = [], {}
    for opening in sorted(members, key=len, reverse=True):
        below = children.get(opening, [])
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        sums[opening] = (sum(sums[c][0] for c in below) or 1, own + sum(sums[c][1] for c in below))
        rows.append((min(members[opening]), len(opening), min(members[opening[:-1]]) if opening else None,
                     len(members[opening]), len(below), *sums[opening],
                     hashlib.sha256(",".join(map(str, sorted(ends.get(opening, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_matches_a_dictionary_of_openings(spark):
    random.seed(5)
    # Turns made up for the test; few distinct ones, so that openings are shared.
    words = [("user", "hi"), ("user", "hí"), ("assistant", "hi"), (None, "x"), ("", "x"), ("user", None), ("a", "long " * 500)]
    conversations = [(i, random.choices(words[:4], k=random.randint(0, 9))) for i in range(700)]
    conversations += [(i, [words[0], words[1]]) for i in range(700, 1100)]
    conversations += [(2000 + i, [words[0]] * 70 + [words[6]] * i) for i in range(3)] + [(7, words), (-3, [words[5]])]
    turns = [(c, t, r, x, "n") for c, rows in conversations if c != 7 for t, (r, x) in enumerate(rows)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, n_convs string").repartition(5)
    gathered = trie.gather_turns(table)
    seven = [rows for c, rows in conversations if c == 7]
    extra = spark.createDataFrame([(7, i, t, r, x) for i, rows in enumerate(seven) for t, (r, x) in enumerate(rows)],
                                  "conv_id long, copy int, turn long, role string, text string")
    for i in range(len(seven)):
        gathered = gathered.unionByName(trie.gather_turns(extra.where(f"copy = {i}")))
    no_turns = [c for c, rows in conversations if not rows and c != 7] + [7] * sum(not rows for rows in seven)
    empty = spark.createDataFrame([(c, None) for c in no_turns] + [(None, None)], "conv_id long, turns array<binary>")
    got = trie.prefix_trie(gathered.unionByName(empty)).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(conversations)


def test_long_lists_of_ids_are_hashed_in_parts(spark, monkeypatch):
    rows = [(i, 0, "user", "same") for i in range(120_001)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["depth"]: r for r in trie.prefix_trie(trie.gather_turns(table)).collect()}
    assert got[1]["ends_sha256"] == hashlib.sha256(",".join(str(r[0]) for r in rows).encode()).hexdigest()
    assert (got[0]["n_convs"], got[0]["n_children"], got[1]["saved_tokens"]) == (120_001, 1, 480_000)


def test_turns_are_ordered_and_an_empty_table_has_no_trie(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "u", "c"), (1, None, "u", "a"), (1, 1, "u", "b"), (2, 0, "u", "a"), (2, 5, "u", "b"), (2, 9, "u", "c")]
    got = trie.prefix_trie(trie.gather_turns(spark.createDataFrame(rows, schema))).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in got) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert trie.prefix_trie(trie.gather_turns(spark.createDataFrame([], schema))).collect() == []
