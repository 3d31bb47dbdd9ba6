"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths, at most one count per possible length, is planned on
the driver. The plan follows linear grouping: long pieces are rounded up within groups of
equal cardinality, the few resulting sizes are combined by the best configurations, the
actual pieces take the places of the rounded ones, and the rest goes where it fits best.
Each step of the plan places many equal pieces in consecutive sequences at once, so its
size does not depend on the number of documents. Spark then numbers the pieces by length
and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokenizing import library_encoder, texts_by_id, tokenizer_json
from ledgerline.session import reuse
from ledgerline.sources.tables import read_table

# Rounded sizes of long pieces.
GROUPS = 32
# Pieces up to this share of a sequence fill the gaps that longer ones leave.
SMALL_SHARE = 0.1


@dataclass
class Plan:
    """Steps that each put ``count`` pieces of one length into consecutive sequences.

    ``length`` and ``rank`` name the first piece of a step: its length and its number among
    pieces of that length. ``sequence`` is its sequence and ``offset`` the place in it.
    """

    capacity: int
    sequences: int = 0
    steps: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, rank, count, sequence, offset
    used: dict[int, int] = field(default_factory=dict)

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        rank = self.used.get(length, 0)
        self.steps.append((length, rank, count, sequence, offset))
        self.used[length] = rank + count


def best_configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[list[int], float]]:
    """Cheapest fractional mix of configurations that covers ``counts`` pieces of ``sizes``.

    A configuration says how many pieces of each size one sequence holds. Starting from
    one size each, the configuration that improves the mix most is added until none does.
    """
    m, lengths = len(sizes), np.array(sizes)
    basis = np.diag([capacity // s for s in sizes]).astype(float)
    amounts = np.array(counts, float) / np.diag(basis)
    for _ in range(50 * m):
        worth = np.linalg.solve(basis.T, np.ones(m))
        # best[capacity + room]: the most worth that fits into room; no room before that.
        best = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
        choice = np.full(capacity + 1, -1)
        for room in range(min(sizes), capacity + 1):
            values = best[capacity + room - lengths] + worth
            i = int(values.argmax())
            if values[i] > best[capacity + room - 1] + 1e-12:
                best[capacity + room], choice[room] = values[i], i
            else:
                best[capacity + room] = best[capacity + room - 1]
        if best[-1] <= 1 + 1e-7:
            break
        column, room = np.zeros(m), capacity
        while room >= min(sizes):
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(ratios))
        step = ratios[leaves]
        amounts = amounts - step * change
        amounts[leaves] = step
        basis[:, leaves] = column
    return [(basis[:, i].astype(int).tolist(), float(amounts[i])) for i in range(m)]


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """Place all pieces of a length histogram in sequences of ``capacity``."""
    plan = Plan(capacity)
    left = {n: c for n, c in histogram.items() if c > 0}
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room: runs of (first sequence, sequences)
    rooms: list[int] = []  # the keys of gaps, ascending

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((sequence, count))

    if left.get(capacity):
        plan.put(capacity, left[capacity], 0, 0)
        plan.sequences = left.pop(capacity)

    # Linear grouping: equal numbers of long pieces, each rounded up to its group's longest.
    long = sorted((n for n in left if n > capacity * SMALL_SHARE), reverse=True)
    share = -(-sum(left[n] for n in long) // GROUPS)
    groups: list[list[list[int]]] = []
    room_in_group = 0
    for n in long:
        c = left[n]
        while c:
            if not room_in_group:
                groups.append([])
                room_in_group = share
            take = min(c, room_in_group)
            groups[-1].append([n, take])
            c, room_in_group = c - take, room_in_group - take

    if groups:
        sizes = [g[0][0] for g in groups]
        merged: dict[int, list[list[int]]] = {}
        for size, group in zip(sizes, groups):
            merged.setdefault(size, []).extend(group)
        sizes = list(merged)
        mix = best_configurations(sizes, [sum(c for _, c in merged[s]) for s in sizes], capacity)
        for shape, amount in mix:
            count = int(amount + 1e-6)
            for size, k in zip(sizes, shape):
                if k:
                    count = min(count, sum(c for _, c in merged[size]) // k)
            # Actual pieces take the rounded places: as many sequences at once as the next
            # length of each size can fill, else one.
            while count:
                run = min([count, *(max(1, merged[s][0][1] // k) for s, k in zip(sizes, shape) if k)])
                at = 0
                for size in (s for s, k in zip(sizes, shape) for _ in range(k)):
                    queue = merged[size]
                    n = queue[0][0]
                    plan.put(n, run, plan.sequences, at)
                    left[n] -= run
                    queue[0][1] -= run
                    if not queue[0][1]:
                        queue.pop(0)
                    at += n
                leave(capacity - at, plan.sequences, run)
                plan.sequences += run
                count -= run

    # Everything else, longest first, goes where it leaves the least room.
    for n in sorted((n for n, c in left.items() if c), reverse=True):
        c = left[n]
        while c:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                layers = capacity // n
                fresh = -(-c // layers)
                leave(capacity, plan.sequences, fresh)
                plan.sequences += fresh
                continue
            room = rooms[at]
            sequence, count = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            take = min(c, count)
            plan.put(n, take, sequence, capacity - room)
            leave(room, sequence + take, count - take)
            leave(room - n, sequence, take)
            c -= take
    return plan


PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int, keeps_blanks: bool) -> DataFrame:
    """Lengths and checksums of each document's pieces: whole documents closed by ``end_id``,
    cut every ``capacity`` ids only if longer."""
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(spec, keeps_blanks)
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = memoryview(raw + end)
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_by_id(docs).mapInArrow(run, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` also needs doc_id and piece, which order pieces of equal length; other columns
    are kept. Rows are dealt by ranges of (length, doc_id, piece), so a length that many
    pieces share is spread over tasks. The driver sees one count per length and per task.
    """
    order = ["length", "doc_id", "piece"]
    # The id holds the task in its upper and the row number in its lower 33 bits.
    ranked = reuse(pieces.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    tasks = sorted(ranked.groupBy(F.shiftright("_at", 33).alias("task")).count().collect())
    task_ids = np.array([t for t, _ in tasks], np.int64)
    task_start = np.cumsum([0, *(c for _, c in tasks)])[:-1].astype(np.int64)
    lengths = sorted(counts)
    first = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist()))
    steps = sorted((first[n] + rank, sequence, offset)
                   for n, rank, _, sequence, offset in plan_packing(counts, capacity).steps)
    begin, sequences, offsets = (np.array(c, np.int64) for c in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            place = task_start[np.searchsorted(task_ids, at >> 33)] + (at & (1 << 33) - 1)
            step = np.searchsorted(begin, place, "right") - 1
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequences[step] + place - begin[step]),
                                   pa.array(offsets[step])], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ranked.drop("_at").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, spec: str, end_id: int, capacity: int = 4096,
                   keeps_blanks: bool = False) -> DataFrame:
    """Pack every whole document into sequences of at most ``capacity`` ids.

    ``docs``: doc_id, text; other columns are ignored. A null text counts as empty and still
    has its end id. Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Rows that repeat a doc_id are packed one by one; an empty table
    gives an empty result.
    """
    return pack_pieces(reuse(token_pieces(docs, spec, end_id, capacity, keeps_blanks)), capacity)


# --------------------------------------------------------------------------- jobs

def packed_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    return pack_documents(read_table(spark, base, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=1)
