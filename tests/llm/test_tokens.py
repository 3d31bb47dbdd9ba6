"""Tokenizing, BPE, stored token files and packing, against the tokenizers library and exact round trips."""

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest

from ledgerline.llm import bpe, packing, token_store
from ledgerline.llm.tokenizing import SLICE_CHARS, library_encoder, tokenizer_json, word_encoder
from ledgerline.session import work_dir

DOCS = "doc_id long, text string, n_tokens string, digest string, start string"

# Made-up texts with odd white space, marks, special tokens and repeats.
TEXTS = [
    None, "", " ", "   ", "\n", "a", " a  b   c ", "tabs\tand\n\n  lines \n x", "don't we'll I'M", "naïve café 東京 🎉🎉",
    "<|endoftext|>", "end<|endoftext|> next <|startoftext|>x", "nul\0 byte", "12345 6,789.00", "aaaaaaaaaaaaaaaaaaaaaa",
    "é É ́x", " non breaking   x", "\x1c\x1d x", "ΣΑΣ ΣΑΣ. İstanbul ß", "the same text", "the same text",
]


def some_texts():
    rng = random.Random(3)
    words = ["the", "Theory", "of", "naïve", "x1", "--", "\n", " ", "\t", "it's", "ß", "12", "…", "\n\n", "<|endoftext|>"]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(200)]
    return TEXTS + made + ["long words and lines \n" * (SLICE_CHARS // 15)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 7, t, "x", "y", None) for i, t in enumerate(some_texts())], DOCS).repartition(5)


def library_ids(name):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tok, [tok.encode(t or "", add_special_tokens=False).ids for t in some_texts()]


@pytest.mark.parametrize("name,keeps_blanks", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_pieces_give_the_ids_of_the_whole_text(name, keeps_blanks):
    _, expected = library_ids(name)
    found = library_encoder(tokenizer_json(name), keeps_blanks).encode([t or "" for t in some_texts()])
    for text, ids, raw in zip(some_texts(), expected, found):
        assert np.frombuffer(raw, "<u4").tolist() == ids, repr(text)[:200]


def test_words_are_encoded_once_whatever_signs_follow():
    tok, _ = library_ids("byte_bpe_50k.json")
    asked = []

    def encode_each(pieces):
        asked.extend(pieces)
        return [np.array(tok.encode(p, add_special_tokens=False).ids, "<u4").tobytes() for p in pieces]

    pieces = [" tree", " tree,", " tree's", " tree!?", " caf\u00e9.", "\n", " <|endoftext|>", " \u6771"]
    found = word_encoder(encode_each, tokenizer_json("byte_bpe_50k.json"), "\n")(pieces)
    assert sum(text.count(" tree") for text in asked) == 1
    assert found == encode_each(pieces)


def test_round_trip_matches_the_library(docs):
    tok, expected = library_ids("byte_bpe_50k.json")
    got = {r["doc_id"]: r for r in bpe.round_trip(docs, tokenizer_json("byte_bpe_50k.json")).collect()}
    assert len(got) == len(expected)
    for i, ids in enumerate(expected):
        row = got[i * 7]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = tok.decode(ids, skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_merges_follow_ranks():
    vocab = {c: i for i, c in enumerate(bpe.byte_letters())}
    merges = [["b", "c"], ["a", "b"], ["a", "a"], ["aa", "bc"]]
    vocab |= {"".join(m): 256 + i for i, m in enumerate(merges)}
    small = bpe.PairIndexBpe(json.dumps({"model": {"vocab": vocab, "merges": merges}, "added_tokens": []}))
    ids = [np.frombuffer(b, "<u4").tolist() for b in small.merge_words([b"aabc", b"abab", b"aaa", b""])]
    assert ids == [[vocab["aabc"]], [vocab["ab"]] * 2, [vocab["aa"], vocab["a"]], []]


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    ids = rng.integers(1000, 1400, n).astype("<u4")
    ids[rng.random(n) < 0.03] = 2**32 - 1  # outliers go to the exception lists
    assert np.array_equal(token_store.unpack(token_store.pack(ids)), ids)
    assert np.array_equal(token_store.unpack(token_store.pack(ids), 1, 2), ids[1024:2048])
    same = np.full(n, 7, "<u4")
    assert np.array_equal(token_store.unpack(token_store.pack(same)), same)


def test_token_files_hold_all_ids_in_order(spark, docs):
    _, expected = library_ids("byte_bpe_50k.json")
    path = work_dir(spark, "tokens-test")
    token_store.write_tokens(docs, path, tokenizer_json("byte_bpe_50k.json"), end_id=2)
    start = 0
    sums = sorted(token_store.token_checksums(spark, path).collect())
    texts = sorted(token_store.read_tokens(spark, path).collect())
    assert len(sums) == len(texts) == len(expected)
    for i, ids in enumerate(expected):
        ids = [*ids, 2]
        assert tuple(sums[i]) == (i * 7, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert texts[i]["ids"] == ids
        start += len(ids)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    spec = tokenizer_json("byte_bpe_50k.json")
    path = work_dir(spark, "tokens-test")
    token_store.write_tokens(none, path, spec, end_id=2)
    assert token_store.token_checksums(spark, path).collect() == []
    assert bpe.round_trip(none, spec).collect() == []
    assert packing.pack_documents(none, spec, end_id=1).collect() == []


def check_places(rows, capacity):
    """Every sequence is filled from 0 without gaps or overlaps."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packing_places_every_piece(docs):
    _, expected = library_ids("word_bpe_49k.json")
    rows = packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), end_id=1, capacity=64).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    for i, ids in enumerate(expected):
        ids = [*ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at:at + 64]
            row = pieces.pop((i * 7, piece))
            assert (row["start"], row["length"]) == (at, len(part))
            assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    assert not pieces
    assert check_places(rows, 64) <= sum(r["length"] for r in rows) / 64 * 1.02 + 1


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_is_near_the_lower_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(6.5, 1.0, 4000 * (seed + 1)).astype(int), 1, 4096)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.plan_packing(counts, 4096)
    assert plan.used == counts
    assert plan.sequences <= -(-lengths.sum() // 4096) * 1.005 + 1
