"""Exact duplicates among texts, found with an index of cuckoo filters.

Each task first indexes its own rows, so that a text copied into a third of all rows
leaves a task only once. The surviving digests are then dealt by value and indexed
again, which gives every group its size and the row that stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import reuse, ship_package
from ledgerline.sources.tables import read_table

SLOTS = 4
MAX_MOVES = 200
# Digests that one task of the second pass indexes, about 300 bytes each.
DIGESTS_PER_TASK = 1_000_000


class CuckooIndex:
    """Live digests with a value each: a cuckoo filter before buckets of stored digests.

    The filter answers most questions about unseen digests from 15-bit fingerprints.
    When it says a digest may be present, the stored digests of its home bucket decide.
    When an insertion finds no free slot, the filter doubles and is refilled from the
    stored digests. ``remove`` takes a digest out of both.
    """

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)
        self._stored: dict[int, dict[bytes, list[int]]] = {}
        self.size = 0

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets  # a power of two
        self._mask = buckets - 1
        self._filter = [0] * (buckets * SLOTS)

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint and the two buckets of a digest."""
        head = int.from_bytes(digest[:8], "little")
        mark = (head >> 48 & 0x7FFF) + 1
        first = head & self._mask
        return mark, first, (first ^ mark * 0x5BD1E995) & self._mask

    def _may_hold(self, mark: int, first: int, second: int) -> bool:
        f = self._filter
        a, b = first * SLOTS, second * SLOTS
        return mark in f[a:a + SLOTS] or mark in f[b:b + SLOTS]

    def _put(self, mark: int, first: int, second: int) -> bool:
        f = self._filter
        for bucket in (first, second):
            a = bucket * SLOTS
            for slot in range(a, a + SLOTS):
                if not f[slot]:
                    f[slot] = mark
                    return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            mark, f[slot] = f[slot], mark
            bucket = (bucket ^ mark * 0x5BD1E995) & self._mask
            a = bucket * SLOTS
            for free in range(a, a + SLOTS):
                if not f[free]:
                    f[free] = mark
                    return True
        return False

    def _grow(self) -> None:
        buckets = self.buckets
        done = False
        while not done:
            buckets *= 2
            self._clear(buckets)
            done = all(self._put(*self._place(d)) for home in self._stored.values() for d in home)

    def get(self, digest: bytes) -> list[int] | None:
        """The value stored for ``digest``, or None."""
        if not self._may_hold(*self._place(digest)):
            return None
        return self._stored.get(digest[8] | digest[9] << 8, {}).get(digest)

    def add(self, digest: bytes, doc_id: int | None, count: int = 1) -> None:
        """Insert ``digest``, or add ``count`` to its group and keep the larger doc_id."""
        place = self._place(digest)
        home = self._stored.setdefault(digest[8] | digest[9] << 8, {})
        held = home.get(digest) if self._may_hold(*place) else None
        if held is not None:
            held[1] += count
            if doc_id is not None and (held[0] is None or doc_id > held[0]):
                held[0] = doc_id
            return
        home[digest] = [doc_id, count]
        self.size += 1
        if not self._put(*place):
            self._grow()

    def remove(self, digest: bytes) -> bool:
        """Delete a live digest; False if it isn't there."""
        if self.get(digest) is None:
            return False
        mark, first, second = self._place(digest)
        for bucket in (first, second):
            a = bucket * SLOTS
            if mark in self._filter[a:a + SLOTS]:
                self._filter[self._filter.index(mark, a, a + SLOTS)] = 0
                break
        del self._stored[digest[8] | digest[9] << 8][digest]
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        for home in self._stored.values():
            for digest, (doc_id, count) in home.items():
                yield digest, doc_id, count


INDEX_SCHEMA = "digest binary, keep_id long, group_size long"


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct digest of a partition: (digest, largest doc_id, rows)."""
    index = CuckooIndex()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            index.add(*row)
    rows = list(index.items())
    for at in range(0, len(rows), 50_000):
        digest, keep, size = zip(*rows[at:at + 50_000])
        yield pa.record_batch([pa.array(digest, pa.binary()), pa.array(keep, pa.int64()),
                               pa.array(size, pa.int64())], ["digest", "keep_id", "group_size"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts and mark the row of the largest doc_id as the one that stays.

    ``docs``: doc_id, text; other columns are ignored. Texts are compared as they are, by
    the SHA-256 of their UTF-8 bytes; a null text counts as empty. Returns one row per
    input row: doc_id, keep_id, group_size, kept, text_sha256. A row without doc_id stays
    only if no row of its group has one; rows that repeat a doc_id are all kept or dropped
    together. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Only ids and digests leave the scan of the texts, which are read once.
    keys = reuse(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")))
    local = keys.select("digest", "doc_id", F.lit(1).cast("long").alias("n")).mapInArrow(_index_rows, INDEX_SCHEMA)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(keys.count() / DIGESTS_PER_TASK))
    index = local.repartition(tasks, "digest").mapInArrow(_index_rows, INDEX_SCHEMA)
    # Texts without a copy need no partner, so only real groups take part in the join.
    copies = index.where("group_size > 1")
    return keys.join(copies, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


# --------------------------------------------------------------------------- jobs

def exact_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    return exact_duplicates(read_table(spark, base, "documents"))
