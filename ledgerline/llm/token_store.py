"""Token ids of documents in files of patched frame-of-reference blocks.

The ids of documents, in ascending doc_id order, form one long stream. It is cut into
segments of whole documents, and each segment into blocks of 1,024 ids. A block keeps its
smallest id once, the rest as differences of a fixed bit width that fits most of them, and
the few larger differences in an exception list. Segments are rows of a Parquet table, so
Spark's own writer commits them on any store and a lost task leaves nothing behind.

Layout of a segment's ``blocks``, little-endian: number of ids (u4); per block its byte
start after the header (u4), smallest id (u4), exceptions (u2) and bit width (u1); then per
block the packed differences, lowest bit first, exception positions (u2) and values (u4).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast
from ledgerline.llm.tokenizing import library_encoder, texts_by_id, tokenizer_json
from ledgerline.session import ship_package, work_dir
from ledgerline.sources.tables import read_table

BLOCK = 1024
# Share of a block's differences that its bit width must fit, in percent.
FITTING = 95
# Ids after which a segment ends, at the next end of a document.
SEGMENT_IDS = 1 << 18
# Writing tasks whose totals may be broadcast (16 bytes each).
MOST_PARTS = 1_000_000
HEADER = np.dtype([("start", "<u4"), ("base", "<u4"), ("exceptions", "<u2"), ("width", "u1")])


def pack(ids: np.ndarray) -> bytes:
    """Blocks of one segment of ids (unsigned 32-bit)."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    if not n:
        return np.array([0], "<u4").tobytes()
    # The last block is filled up with its last id, which changes neither base nor width much.
    full = np.concatenate([ids, np.full(blocks * BLOCK - n, ids[-1], ids.dtype)]).reshape(blocks, BLOCK)
    base = full.min(axis=1)
    diff = (full - base[:, None]).astype("<u4")
    bits = np.frexp(diff.astype(np.float64))[1].astype(np.uint8)
    rank = BLOCK * FITTING // 100
    width = np.partition(bits, rank, axis=1)[:, rank]
    header = np.zeros(blocks, HEADER)
    header["base"], header["width"] = base, width
    bodies: list[bytes] = [b""] * blocks
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        bit = np.unpackbits(diff[rows].view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bit[:, :, :w].reshape(len(rows), -1), axis=1, bitorder="little")
        for row, body in zip(rows.tolist(), packed):
            bodies[row] = body.tobytes()
    for row in np.flatnonzero((bits > width[:, None]).any(axis=1)).tolist():
        at = np.flatnonzero(bits[row] > width[row])
        header["exceptions"][row] = len(at)
        bodies[row] += at.astype("<u2").tobytes() + diff[row, at].tobytes()
    header["start"] = np.cumsum([0, *map(len, bodies[:-1])])
    return b"".join([np.array([n], "<u4").tobytes(), header.tobytes(), *bodies])


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks from ``first`` up to ``last`` (all by default)."""
    n = int(np.frombuffer(data, "<u4", 1)[0])
    blocks = -(-n // BLOCK)
    header = np.frombuffer(data, HEADER, blocks, 4)
    body = 4 + blocks * HEADER.itemsize
    last = blocks if last is None else min(last, blocks)
    out = np.zeros((max(0, last - first), BLOCK), "<u4")
    raw = np.frombuffer(data, np.uint8)
    chosen = header[first:last]
    starts = chosen["start"].astype(np.int64) + body
    for w in np.unique(chosen["width"]).tolist():
        rows = np.flatnonzero(chosen["width"] == w)
        size = BLOCK * w // 8
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        if w:
            packed = raw[starts[rows][:, None] + np.arange(size)]
            bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        out[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row in np.flatnonzero(chosen["exceptions"]).tolist():
        k, at = int(chosen["exceptions"][row]), int(starts[row]) + BLOCK * int(chosen["width"][row]) // 8
        out[row, np.frombuffer(data, "<u2", k, at)] = np.frombuffer(data, "<u4", k, at + 2 * k)
    out += chosen["base"][:, None]
    return out.reshape(-1)[:n - first * BLOCK]


SEGMENT_SCHEMA = ("part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                  "blocks binary")


def write_tokens(docs: DataFrame, path: str, spec: str, end_id: int, keeps_blanks: bool = True) -> None:
    """Encode every whole text, add ``end_id`` and write all ids in ascending doc_id order.

    ``docs``: doc_id, text; other columns are ignored, a null text counts as empty and a row
    without doc_id comes first. ``spec`` is the text of a ``tokenizers`` file. Texts are
    dealt by ranges of doc_id before they are encoded, so a task holds one segment at a time.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(spec, keeps_blanks)
        part = TaskContext.get().partitionId()
        before, held, parts, doc_ids, lengths = 0, 0, [], [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([held], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([pack(ids)], pa.binary())],
                ["part", "before", "n_tokens", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                parts += [raw, end]
                doc_ids.append(doc_id)
                lengths.append(len(raw) // 4 + 1)
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    yield close()
                    before, held, parts, doc_ids, lengths = before + held, 0, [], [], []
        if doc_ids:
            yield close()

    ordered = texts_by_id(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def segments(spark: SparkSession, path: str) -> DataFrame:
    """Stored segments with the number of ids before each, in ``start``.

    The writer knows the ids before a segment within its own task; the running total over
    tasks has one small row per writing task.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(earlier, F.lit(0)).alias("part_start")))
    return (stored.join(bounded_broadcast(parts, MOST_PARTS), "part")
            .withColumn("start", F.col("part_start") + F.col("before")))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its ids: doc_id, start (ids of all documents before it), ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ids in _documents(batches):
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                   pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "start", "ids"])

    ship_package(spark)
    return _by_segment(spark, path).mapInArrow(run, "doc_id long, start long, ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and the CRC-32 of each document's ids
    as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ids in _documents(batches):
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                   pa.array([len(x) for x in ids], pa.int64()),
                                   pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])

    ship_package(spark)
    return _by_segment(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _by_segment(spark: SparkSession, path: str) -> DataFrame:
    return segments(spark, path).select("start", "doc_ids", "lengths", "blocks")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Ids, starts and token arrays of the documents of each segment."""
    for batch in batches:
        for row in range(batch.num_rows):
            start, doc_ids, lengths, blocks = (batch.column(i)[row].as_py() for i in range(4))
            ends = np.cumsum(lengths)
            yield doc_ids, (start + ends - lengths).tolist(), np.split(unpack(blocks), ends[:-1])


# --------------------------------------------------------------------------- jobs

def token_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all documents, each closed by id 2, and read the files back."""
    path = work_dir(spark, "tokens")
    write_tokens(read_table(spark, base, "documents"), path, tokenizer_json("byte_bpe_50k.json"), end_id=2)
    return token_checksums(spark, path)
