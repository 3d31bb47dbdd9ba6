"""Removal of passages that an earlier document already has, by suffix trees over words.

A passage counts from 13 words on. Only suffixes at anchors are looked at: short word sequences that any
two equal passages pick alike. Suffixes are grouped by the words they start with, and starts that a single
document has are dropped. A start that is too frequent for one task is replaced by longer ones. Each group
fits a task, which lays out its suffix tree as sorted suffixes with the lengths of their common beginnings.
Nodes deep enough, taken with the words before the anchor, are the repeated passages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import ship_package
from ledgerline.sources.tables import read_table

# Words that a passage needs to count, and words that an anchor has.
PASSAGE = 13
ANCHOR = 5
# Suffixes with one start that a task takes; more get the start of a whole passage.
GROUP_ROWS = 100_000
# Suffixes that a task lays out at a time, and bytes of text that it searches for anchors at a time.
TREE_ROWS = 100_000
TEXT_BYTES = 1 << 21

MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


# --------------------------------------------------------------------------------- word hashes

def _powers(n: int, factor: int) -> np.ndarray:
    found = np.full(n, factor, np.uint64)
    if n:
        found[0] = 1
    return np.cumprod(found, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * MIX)
STEP = 0xD1342543DE82EF95  # odd, so that it has an inverse
BACK = pow(STEP, -1, 1 << 64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word in texts that lie one after another in ``data``.

    ``bounds``: where each text begins, and where the last one ends. Equal words have equal hashes.
    """
    blank = SPACE[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = blank[:-1], blank[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts] = True
    after[cuts - 1] = True
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * _powers(len(data), STEP), out=total[1:])
    hashes = (total[ends] - total[starts]) * _powers(len(data), BACK)[starts]
    return _mixed(hashes), np.searchsorted(bounds, starts, side="right") - 1


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def anchors(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors: in every passage, the word sequence with the smallest hash.

    Equal passages have the same anchors, so two documents with a common passage share one. Returns
    each anchor's position and hash, and how many words before and from it on its passages take in.
    """
    if len(words) < PASSAGE:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none
    grams = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        grams = grams * MIX + words[i:len(grams) + i]
    grams = _mixed(grams) | np.uint64(1)
    width = PASSAGE - ANCHOR + 1
    least = _sliding(grams, width, np.minimum)
    least = np.where(text[:len(least)] == text[PASSAGE - 1:], least, np.uint64(0))  # passages end with their text
    least = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(least, width, np.maximum) == grams)
    # Passages that start o words before their anchor, o from 8 to 0.
    own = np.lib.stride_tricks.sliding_window_view(least, width)[chosen] == grams[chosen][:, None]
    return chosen, grams[chosen], width - 1 - own.argmax(axis=1), PASSAGE - own[:, ::-1].argmax(axis=1)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the bounds of its values."""
    wide = column.cast(pa.large_binary())
    bounds = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


# An anchor's place: 16 times its position, plus the words before it, times 16, plus the words from it on.
ANCHOR_SCHEMA = "gram long, doc_id long, place long, more array<struct<doc_id:long,place:long>>"
# From this many occurrences in a batch on, an anchor's places share one row.
MANY = 8


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor in a batch of (doc_id, text). One that occurs often there has one row, with its other places in ``more``."""
    kind = pa.struct([("doc_id", pa.int64()), ("place", pa.int64())])
    for batch in batches:
        data, bounds = _buffers(batch.column(1))
        docs = batch.column(0).to_numpy()
        found, first = [], 0
        while first < len(docs):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + TEXT_BYTES, side="right")) - 1)
            words, text = word_hashes(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
            at, grams, before, after = anchors(words, text)
            begins = np.searchsorted(text, np.arange(last - first))
            found.append((grams.view(np.int64), docs[first:last][text[at]], ((at - begins[text[at]]) * 16 + before) * 16 + after))
            first = last
        if not found:
            continue
        grams, doc_ids, places = map(np.concatenate, zip(*found))
        order = np.argsort(grams, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], grams[order][1:] != grams[order][:-1]])[:len(order)])
        times = np.diff(np.append(starts, len(order)))
        often = np.repeat(times >= MANY, times)
        often[starts] = False
        rows, others = order[~often], order[often]
        extra = np.zeros(len(order), np.int64)
        extra[order[starts]] = np.where(times >= MANY, times - 1, 0)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(extra[rows])]).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(doc_ids[others]), pa.array(places[others])], fields=list(kind)),
            mask=pa.array(extra[rows] == 0))
        by_text = np.argsort(rows)  # neighbours from one text take less room in a shuffle
        rows = rows[by_text]
        yield pa.record_batch([pa.array(grams[rows]), pa.array(doc_ids[rows]), pa.array(places[rows]), lists.take(pa.array(by_text))],
                              ["gram", "doc_id", "place", "more"])


# -------------------------------------------------------------------------------- suffix trees

SUFFIX = pa.schema([("start", pa.int64()), ("doc_id", pa.int64()), ("mark", pa.int64()), ("at", pa.int32()),
                    ("before", pa.int32()), ("words", pa.binary()), ("also_at", pa.binary())])
SUFFIX_SCHEMA = "start long, doc_id long, mark long, at int, before int, words binary, also_at binary"
REPEATS = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("at", pa.int32()), ("repeats", pa.int32())])
REPEAT_SCHEMA = "doc_id long, mark long, at int, repeats int"
# In place of the words before an anchor: a row that lists repeats which are known already.
KNOWN = -1


@cache
def _possible(before: int, after: int) -> int:
    """Bits of the passages around an anchor that its document has room for: bit o starts o words before."""
    return sum(1 << o for o in range(PASSAGE - ANCHOR + 1) if o <= before and PASSAGE - o <= after)


def _cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes at shared anchors, with the words before them that passages take in, from (doc_id, mark, text, shared).

    Of suffixes in a batch that are equal, those before them included, only the smallest document's goes on.
    The others are known to be repeats. So a passage that very many documents share leaves a task a few times only.
    Of equal suffixes in one text, the first lists the places of the others.
    """
    for batch in batches:
        smallest: dict[tuple[int, bytes], int] = {}
        found = []
        for doc_id, mark, text, shared in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.encode().split()
            cut = []
            for place, frequent in {(s["place"], s["frequent"]) for s in shared}:
                at, before, after = place >> 8, place >> 4 & 15, place & 15
                places = [(at, before, after)]
                if frequent:
                    places = [(at - o, 0, PASSAGE) for o in range(PASSAGE - after, before + 1)]
                for place, before, after in places:
                    key = before, b" ".join(words[place - before:place + after])
                    if doc_id < smallest.get(key, doc_id + 1):
                        smallest[key] = doc_id
                    start = zlib.crc32(b" ".join(words[place:place + (PASSAGE if frequent else ANCHOR)]))
                    cut.append((start, place, after, key))
            found.append((doc_id, mark, cut))
        rows = []
        for doc_id, mark, cut in found:
            known, own = [], {}
            for start, at, after, key in cut:
                if smallest[key] < doc_id:
                    known += at, _possible(key[0], after)
                else:
                    own.setdefault((start, key), []).append(at)
            rows += [(start, doc_id, mark, at, *key, np.array(others, np.int32).tobytes() if others else None)
                     for (start, key), (at, *others) in own.items()]
            if known:
                rows.append((doc_id, doc_id, mark, 0, KNOWN, np.array(known, np.int32).tobytes(), None))
        for first in range(0, len(rows), 50_000):
            columns = zip(*rows[first:first + 50_000])
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SUFFIX)], schema=SUFFIX)


def repeats(suffixes: pa.Array, before: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each suffix, the bits of passages around its anchor that a smaller document has too."""
    data, bounds = _buffers(suffixes)
    hashes, text = word_hashes(data, bounds)
    most = PASSAGE - ANCHOR
    begins = np.searchsorted(text, np.arange(len(before)))
    place = np.arange(len(text)) - begins[text] - before[text] + most
    table = np.zeros((len(before), most + PASSAGE), np.uint64)
    table[text, place] = hashes
    after = np.bincount(text, minlength=len(before)) - before
    # The tree: suffixes in order, and how many words each has in common with the one before it.
    order = np.lexsort(table[:, :most - 1:-1].T)
    table, before, docs, after = table[order], before[order], docs[order], after[order]
    common = np.zeros(len(order), int)
    common[1:] = np.logical_and.accumulate(table[1:, most:] == table[:-1, most:], axis=1).sum(axis=1)
    found = np.zeros(len(order), np.int32)
    ahead = np.zeros(len(order), np.uint64)  # the words before the anchor, as many as the passage takes
    for o in range(most + 1):
        if o:
            ahead = _mixed(ahead * MIX + table[:, most - o])
        node = np.cumsum(common < PASSAGE - o)
        room = np.flatnonzero((before >= o) & (after >= PASSAGE - o))
        if not len(room):
            continue
        room = room[np.lexsort((ahead[room], node[room]))]
        new = np.ones(len(room), bool)
        new[1:] = (node[room][1:] != node[room][:-1]) | (ahead[room][1:] != ahead[room][:-1])
        first = np.minimum.reduceat(docs[room], np.flatnonzero(new))[np.cumsum(new) - 1]
        found[room[docs[room] > first]] |= 1 << o
    result = np.empty_like(found)
    result[order] = found
    return result


def _search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, mark, at, repeats) from suffixes sorted by their start."""

    def spread(rows, times, at, bits):
        """Several places and outcomes for each row."""
        return pa.record_batch([pa.array(np.repeat(rows["doc_id"].to_numpy(), times)), pa.array(np.repeat(rows["mark"].to_numpy(), times)),
                                pa.array(at), pa.array(bits)], schema=REPEATS)

    def search(parts):
        whole = pa.Table.from_batches(parts).combine_chunks()
        listed = whole["before"].to_numpy() == KNOWN
        known, open_ = whole.filter(pa.array(listed)), whole.filter(pa.array(~listed))
        if len(known):
            data, bounds = _buffers(known["words"].combine_chunks())
            pairs = data.view(np.int32).reshape(-1, 2)
            yield spread(known, np.diff(bounds) // 8, pairs[:, 0], pairs[:, 1])
        if len(open_):
            bits = repeats(open_["words"].combine_chunks(), open_["before"].to_numpy(), open_["doc_id"].to_numpy())
            some = open_.append_column("repeats", pa.array(bits)).filter(pa.array(bits != 0))
            yield from some.select(["doc_id", "mark", "at", "repeats"]).to_batches()
            several = some.filter(some["also_at"].is_valid())
            if len(several):
                data, bounds = _buffers(several["also_at"].combine_chunks())
                times = np.diff(bounds) // 4
                yield spread(several, times, data.view(np.int32), np.repeat(several["repeats"].to_numpy(), times))

    held, rows = [], 0
    for batch in batches:
        start = batch.column(0).to_numpy()
        if rows >= TREE_ROWS:  # go on to the end of the last start, so that its suffixes stay together
            last = held[-1].column(0)[-1].as_py()
            end = int(np.searchsorted(start, last, side="right"))
            held.append(batch.slice(0, end))
            if end == batch.num_rows:
                rows += end
                continue
            yield from search(held)
            held, rows, batch = [], 0, batch.slice(end)
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield from search(held)


# --------------------------------------------------------------------------------- all documents

def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the repeats of each text, from (doc_id, mark, text, found)."""
    for batch in batches:
        counts, spans, kept = [], [], []
        for _, mark, text, found in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for one in found or []:
                if one["mark"] == mark:
                    for o in range(PASSAGE - ANCHOR + 1):
                        if one["repeats"] >> o & 1:
                            gone[one["at"] - o] += 1
                            gone[one["at"] - o + PASSAGE] -= 1
            counts.append(len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(gone)[:-1] > 0, [0]]).astype(np.int8)))
            pairs = edges.reshape(-1, 2).tolist()
            spans.append([{"start": a, "length": b - a} for a, b in pairs])
            at, rest = 0, []
            for a, b in pairs:
                rest += words[at:a]
                at = b
            kept.append(b" ".join(rest + words[at:] if at else words).decode())
        yield pa.record_batch(
            [batch.column(0), pa.array(counts, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "removed", "kept_text"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word inside 13 consecutive words that also occur in a document with a smaller id.

    ``docs``: doc_id, text; other columns are ignored. Words are what blanks, tabs and line breaks (ASCII)
    separate, unchanged. Repeats are judged on the texts as they came in, so a passage stays in the first
    document that has it, and repeats within one document stay too. Returns one row per input row: doc_id,
    n_words, removed (start and length of each removed stretch, in words) and kept_text (the other words,
    one blank between them). A null text has no words. A row without doc_id keeps all its words and takes
    none from others; rows that repeat a doc_id take none from each other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    # The mark tells texts apart that share a doc_id.
    doc_id = F.col("doc_id")
    if dict(docs.dtypes)["doc_id"] != "bigint":  # an idle cast would keep Spark from reusing the dealt texts
        doc_id = doc_id.cast("long").alias("doc_id")
    every = docs.select(doc_id, F.crc32(text.cast("binary")).alias("mark"), text.alias("text"))
    texts = every.where("doc_id is not null")
    found = texts.select("doc_id", "text").mapInArrow(_find_anchors, ANCHOR_SCHEMA).repartition(tasks, "gram")
    same = Window.partitionBy("gram")
    place = F.array(F.struct("doc_id", "place"))
    once = F.col("more").isNull()
    found = found.select("*", F.when(once, F.col("doc_id")).otherwise(F.least("doc_id", F.array_min("more.doc_id"))).alias("low"),
                         F.when(once, F.col("doc_id")).otherwise(F.greatest("doc_id", F.array_max("more.doc_id"))).alias("high"),
                         F.when(once, 1).otherwise(F.size("more") + 1).alias("n"))
    shared = (found.select("doc_id", "place", "more", F.min("low").over(same).alias("low"), F.max("high").over(same).alias("high"),
                           F.sum("n").over(same).alias("n")).where("low < high")
              .select(F.explode(F.when(F.col("more").isNull(), place).otherwise(F.concat(place, "more"))).alias("one"),
                      (F.col("n") > GROUP_ROWS).alias("frequent"))
              .groupBy("one.doc_id").agg(F.collect_list(F.struct("one.place", "frequent")).alias("shared")))
    # The texts are dealt out once, for cutting suffixes and again for removing what was found.
    texts = texts.repartition(tasks, "doc_id")
    suffixes = (texts.join(shared, "doc_id").select("doc_id", "mark", "text", "shared").mapInArrow(_cut_suffixes, SUFFIX_SCHEMA)
                .repartition(tasks, "start").sortWithinPartitions("start"))
    again = (suffixes.mapInArrow(_search_trees, REPEAT_SCHEMA)
             .groupBy("doc_id").agg(F.collect_list(F.struct("mark", "at", "repeats")).alias("found")))
    alone = every.where("doc_id is null").withColumn("found", F.lit(None).cast("array<struct<mark:long,at:int,repeats:int>>"))
    return (texts.join(again, "doc_id", "left").select("doc_id", "mark", "text", "found").unionByName(alone)
            .mapInArrow(_keep_rest, "doc_id long, n_words long, removed array<struct<start:long,length:long>>, kept_text string"))


# --------------------------------------------------------------------------- jobs

def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Words, removed words and digest of what stays, per document."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return drop_repeated_passages(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
