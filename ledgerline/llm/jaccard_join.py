"""Near-duplicate texts: a join on the Jaccard similarity of word n-grams.

Texts with equal n-grams form a class first, so copies are compared once. Classes that
agree in a band of MinHash values fall into one group. Inside a group, MinHash values are
compared a few at a time, and a pair is dropped as soon as its chance to reach the threshold
is negligible; the n-grams of the remaining pairs are compared exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.links import (LINK_SCHEMA, block_counts, by_pair, components, deal_block_pairs, link_rows)
from ledgerline.llm.tokenizing import forget_encoders
from ledgerline.session import reuse, ship_package
from ledgerline.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
# Two texts at the threshold share no band with a chance of 1 in 6,000.
BANDS, BAND_VALUES = 48, 8
# MinHash values compared at a time, and in all, before the exact comparison.
STEP, COMPARED = 16, 128
TOLERANCE = 1e-6
BLOCK_ROWS = 1024

_WORD = re.compile(r"\w+")
_KNOWN_WORDS = 200_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)


class _Words(dict):
    def __missing__(self, word: str) -> int:
        value = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        if len(self) < _KNOWN_WORDS:
            self[word] = value
        return value


_HASHES = _Words()


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of the word n-grams of a text, ascending. Case and punctuation
    don't count; a text of fewer words has one n-gram of all of them, an empty one none."""
    found = _WORD.findall(text.lower())
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    n = max(1, len(h) - words + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(words, len(h))):
        total = total * _MIX + h[i:i + n]
        total ^= total >> np.uint64(29)
    return np.unique(total)


def minhash(found: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingles."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    seeds = (found ^ found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(seeds), 1024):
        mixed = seeds[at:at + 1024, None] * _FACTORS + _TERMS
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        np.minimum(low, mixed.min(axis=0), out=low)
    return low


def _band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit number per band, different for equal values in different bands."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T.astype(np.uint64):
        total = (total ^ column) * _MIX
        total ^= total >> np.uint64(31)
    return total.view(np.int64)


def least_matches(similarity: float, tolerance: float) -> dict[int, int]:
    """After n compared values, the matches below which a pair is dropped.

    With every similarity equally likely beforehand, the chance that a pair with m matches
    reaches the threshold t is that of at most m hits in n + 1 draws of chance t.
    """
    found = {}
    for n in range(STEP, COMPARED + 1, STEP):
        chance, m = 0.0, 0
        while m <= n:
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if chance >= tolerance:
                break
            m += 1
        found[n] = m
    return found


def similar_pairs(sets: list[np.ndarray], values: np.ndarray, pairs: tuple[np.ndarray, np.ndarray],
                  similarity: float, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``pairs`` of positions whose sets reach ``similarity``."""
    a, b = pairs
    matches = np.zeros(len(a), np.int16)
    for n, least in least_matches(similarity, tolerance).items():
        part = slice(n - STEP, n)
        for at in range(0, len(a), 1 << 16):
            rows = slice(at, at + (1 << 16))
            matches[rows] += (values[a[rows], part] == values[b[rows], part]).sum(axis=1, dtype=np.int16)
        likely = matches >= least
        a, b, matches = a[likely], b[likely], matches[likely]
    if not len(a):
        return a, b
    # Shared n-grams of all pairs at once: products of 0/1 matrices over the n-grams that
    # more than one of the texts has, some thousand n-grams at a time.
    used = np.unique(np.concatenate([a, b]))
    sizes = np.array([len(sets[i]) for i in used])
    owner = np.repeat(np.arange(len(used)), sizes)
    gram, number, often = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    column = np.cumsum(often > 1) - 1
    shared = often[number] > 1
    owner, number = owner[shared], column[number[shared]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(used), len(used)), np.float32)
    width = 4096
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        lo, hi = np.searchsorted(number, [start, start + width])
        has = np.zeros((len(used), width), np.float32)
        has[owner[lo:hi], number[lo:hi] - start] = 1
        common += has @ has.T
    i, j = np.searchsorted(used, a), np.searchsorted(used, b)
    both = common[i, j].astype(np.float64)
    enough = both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9
    return a[enough], b[enough]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_encoders()
    for batch in batches:
        keys, bands = [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text or "")
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            bands.append(_band_keys(minhash(found)) if len(found) else None)
        yield pa.record_batch([batch.column(0), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                              ["doc_id", "grams", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its shingles and first MinHash values."""
    for batch in batches:
        found = [shingles(t or "") for t in batch.column(batch.num_columns - 1).to_pylist()]
        values = [minhash(f)[:COMPARED].astype(np.uint16).tobytes() for f in found]
        yield pa.record_batch([*batch.columns[:-1], pa.array([f.tobytes() for f in found], pa.binary()),
                               pa.array(values, pa.binary())], [*batch.schema.names[:-1], "set", "values"])


def _compare(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_pair(batches):
            ids, weights = rows["id"].to_numpy(), rows["copies"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in rows["set"].to_pylist()]
            values = np.frombuffer(b"".join(rows["values"].to_pylist()), np.uint16).reshape(len(ids), COMPARED)
            if rows["first"][0] == rows["second"][0]:
                pairs = np.triu_indices(len(ids), 1)
            else:
                side = rows["second_side"].to_numpy()
                one, two = np.flatnonzero(~side), np.flatnonzero(side)
                pairs = np.repeat(one, len(two)), np.tile(two, len(one))
            a, b = similar_pairs(sets, values, pairs, similarity)
            if len(a):
                yield link_rows(ids, weights, a, b)
    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link texts whose sets of five-word n-grams have a Jaccard similarity of ``similarity``
    or more, and find the groups they form.

    ``docs``: doc_id, text; other columns are ignored. Returns one row per input row: doc_id,
    n_links (other documents linked directly, copies included), component_id (smallest doc_id
    reachable by links, its own included) and kept (doc_id = component_id). Texts without a
    word (null ones too) link with nothing, nor do rows without doc_id, which are kept. Rows
    that repeat a doc_id are kept or dropped together. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = reuse(docs.mapInArrow(_signatures, "doc_id long, grams binary, bands array<long>"))
    known = signed.where("doc_id is not null and grams is not null")
    classes = reuse(known.groupBy("grams").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))

    # One row per class and band. A band's classes all hang on its smallest one.
    bands = (known.select("grams", F.col("doc_id").alias("id"), "bands").join(classes, ["grams", "id"], "left_semi")
             .dropDuplicates(["id"]).select("id", F.explode("bands").alias("band")))
    bands = reuse(bands)
    heads = bands.groupBy("band").agg(F.min("id").alias("root"), F.count("*").alias("n")).where("n > 1")
    groups = components(bands.join(heads.select("band", "root"), "band").select("id", "root"))
    members = groups.unionByName(groups.select(F.col("component_id").alias("id"), "component_id").distinct())
    members = reuse(members.withColumnRenamed("component_id", "group"))
    members = (members.join(block_counts(members, BLOCK_ROWS), "group")
               .join(classes.select("id", "copies"), "id"))

    # Only texts with a possible partner are read again.
    texts = docs.withColumnRenamed("doc_id", "id").join(members, "id").dropDuplicates(["id"])
    texts = texts.select("id", "group", "blocks", "copies", "text")
    sets = texts.mapInArrow(_with_sets, "id long, group long, blocks int, copies long, set binary, values binary")
    links = reuse(deal_block_pairs(sets).mapInArrow(_compare(similarity), LINK_SCHEMA))

    found = (classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(components(links.select("id", "root")), "id", "left")
             .where("copies > 1 or links is not null"))
    found = found.select("grams", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component_id", "id").alias("component_id"))
    # Rows without an id have no class to join.
    key = F.when(F.col("doc_id").isNotNull(), F.col("grams")).alias("grams")
    joined = signed.select("doc_id", key).join(found, "grams", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


# --------------------------------------------------------------------------- jobs

def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicates(read_table(spark, base, "documents"))
