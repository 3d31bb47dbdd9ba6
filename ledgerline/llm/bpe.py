"""Byte-pair encoding and decoding of whole texts with an index of pair positions.

All new words of a batch are merged together: the index maps every adjacent pair of
symbols to its positions, the pair of the lowest rank is merged everywhere, and only the
lists of the neighbouring pairs change.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.tokenizing import PieceEncoder, blank_led_pieces, texts_by_id, tokenizer_json
from ledgerline.sources.tables import read_table

# How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
GAP = -1  # stands between words and in place of merged symbols


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: visible Latin-1
    characters stand for themselves, all other bytes for the letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def _without_overlaps(at: np.ndarray, nxt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal symbols in a row, the pairs that merge when taken from the left."""
    order = np.argsort(at)
    kept, taken = [], -1
    for i, a, b in zip(order.tolist(), at[order].tolist(), nxt[order].tolist()):
        if a != taken:
            kept.append(i)
            taken = b
    return at[kept], nxt[kept]


class PairIndexBpe:
    """A byte-level BPE vocabulary with its merges, read from a ``tokenizers`` file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        vocab = data["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        letters = byte_letters()
        self._byte_id = np.array([vocab[c] for c in letters])
        self._merged = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        # Pairs as sorted numbers with their ranks; the last one ends every search.
        self._span = max(vocab.values()) + 1
        pairs = np.array([a * self._span + b for a, b, _ in self._merged] + [np.iinfo(np.int64).max])
        self._pair_rank = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._pair_rank]
        self._special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        byte_of = {c: b for b, c in enumerate(letters)}
        self._bytes = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items() if t not in self._special}
        self._bytes |= {i: t.encode() for t, i in self._special.items()}
        self._decimal = {i: str(i) for i in self._bytes}
        self.encoder = PieceEncoder(self.encode_pieces, blank_led_pieces)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or -1 where it never merges."""
        pair = left * self._span + right
        at = np.searchsorted(self._pairs, pair)
        known = self._pairs[at] == pair
        return np.where(known & (left >= 0) & (right >= 0), self._pair_rank[at], -1)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes + 1)])
        symbols = np.full(ends[-1] + 1, GAP, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False  # a gap before, between and after the words
        symbols[inside] = self._byte_id[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

        places: dict[int, list[int]] = {}
        first = self._ranks(symbols[:-1], symbols[1:])
        order = np.argsort(first, kind="stable")
        ranks, begins = np.unique(first[order], return_index=True)
        for r, at in zip(ranks.tolist(), np.split(order, begins[1:])):
            if r >= 0:
                places[r] = at.tolist()
        active = list(places)
        heapq.heapify(active)
        while active:
            r = heapq.heappop(active)
            left, right, new = self._merged[r]
            at = np.array(places.pop(r))
            nxt = after[at]
            # An earlier merge may have taken one of the two symbols.
            held = (symbols[at] == left) & (symbols[nxt] == right)
            at, nxt = at[held], nxt[held]
            if left == right:
                at, nxt = _without_overlaps(at, nxt)
            symbols[at], symbols[nxt] = new, GAP
            end = after[nxt]
            after[at], before[end] = end, at
            # Only the pairs that now begin or end with the new symbol change.
            start = before[at]
            where = np.concatenate([start[symbols[start] != new], at])
            changed = self._ranks(symbols[where], symbols[after[where]])
            merges = changed >= 0
            for q, place in zip(changed[merges].tolist(), where[merges].tolist()):
                if q in places:
                    places[q].append(place)
                else:
                    places[q] = [place]
                    heapq.heappush(active, q)
        live = np.concatenate([[0], np.cumsum(symbols != GAP)])
        ids = symbols[symbols != GAP].astype("<u4").tobytes()
        cuts = (live[ends] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece of text; the strings of special tokens become their ids."""
        split = self._split
        parts = [WORDS.findall(p) if split is None or not split.search(p) else self._words(p) for p in pieces]
        words = list(set(chain.from_iterable(parts)).difference(self._special))
        ids = dict(zip(words, self.merge_words([w.encode() for w in words])))
        ids |= {text: np.array([i], "<u4").tobytes() for text, i in self._special.items()}
        return [ids[row[0]] if len(row) == 1 else b"".join(map(ids.__getitem__, row)) for row in parts]

    def _words(self, piece: str) -> list[str]:
        """Words of a piece in which special tokens stand."""
        found = []
        for i, text in enumerate(self._split.split(piece)):
            found += [text] if i % 2 else WORDS.findall(text)
        return found

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", errors="replace")

    def listed(self, ids: list[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self._decimal.__getitem__, ids))


_LOADED: dict[int, PairIndexBpe] = {}


def load(spec: str) -> PairIndexBpe:
    """The vocabulary of ``spec``, kept for the life of the Python worker."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED[key] = PairIndexBpe(spec)
    return _LOADED[key]


ROUND_TRIP_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """Encode every whole text, decode its ids again and return digests of both.

    ``docs``: doc_id, text; other columns are ignored. ``spec`` is the text of a byte-level
    ``tokenizers`` file. A null text counts as empty and has no ids. Returns one row per
    input row: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8). Nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in batches:
            counts, listed, decoded = [], [], []
            for raw in bpe.encoder.encode(batch.column(1).to_pylist()):
                ids = np.frombuffer(raw, "<u4").tolist()
                counts.append(len(ids))
                listed.append(hashlib.sha256(bpe.listed(ids).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()),
                                   pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts_by_id(docs).mapInArrow(run, ROUND_TRIP_SCHEMA)


# --------------------------------------------------------------------------- jobs

def round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    return round_trip(read_table(spark, base, "documents"), tokenizer_json("byte_bpe_50k.json"))
