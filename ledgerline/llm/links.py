"""Links between rows of large groups: comparison in blocks, and connected components.

Pairs never leave a task. A group is cut into blocks of bounded size, each pair of blocks
is compared in one task, and only one row per member comes out: how much it is linked to,
and the smallest member it is connected with there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reuse

LINK_SCHEMA = "id long, links long, root long"


def block_counts(members: DataFrame, rows_per_block: int) -> DataFrame:
    """(group, blocks) for members with a column ``group``."""
    return members.groupBy("group").agg(F.ceil(F.count("*") / rows_per_block).cast("int").alias("blocks"))


def deal_block_pairs(members: DataFrame) -> DataFrame:
    """Send each member to every pair of blocks of its group that it takes part in.

    ``members``: id, group (long), blocks and any payload. The result is partitioned and
    sorted by group, first and second block; ``second_side`` tells the blocks of a pair apart.
    """
    dealt = (members.withColumn("_block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("_block", "_other")).withColumn("second", F.greatest("_block", "_other"))
             .withColumn("second_side", F.col("_block") > F.col("first")))
    payload = [c for c in members.columns if c not in ("group", "blocks")]
    keys = ["group", "first", "second"]
    return dealt.select(*keys, "second_side", *payload).repartition(*keys).sortWithinPartitions(*keys)


def by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pair of blocks, from batches sorted by their first three columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(keys[:, a].tolist())
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position connected with each of ``n`` positions by the pairs (a, b)."""
    found = np.arange(n)
    while True:
        new = found.copy()
        np.minimum.at(new, a, found[b])
        np.minimum.at(new, b, found[a])
        new = new[new]
        if np.array_equal(new, found):
            return found
        found = new


def link_rows(ids: np.ndarray, weights: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """One row per linked member: the weight of its partners, and the smallest connected id.

    ``a`` and ``b`` are positions of linked members, each pair once.
    """
    order = np.argsort(ids, kind="stable")  # so that the smallest position has the smallest id
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    total = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
    linked = np.flatnonzero(total)
    root = ids[order][roots(len(ids), place[a], place[b])[place[linked]]]
    return pa.record_batch([pa.array(ids[linked]), pa.array(total[linked].astype(np.int64)), pa.array(root)],
                           ["id", "links", "root"])


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``edges`` (id, root): the smallest id connected to it.

    Every round hangs each id's larger neighbours, then its smaller ones, on the smallest
    of them, until all of a component hang on its smallest id. Rounds grow with the logarithm
    of a component's width. Edges are checkpointed each round; none reach the driver.
    """
    edges = reuse(edges.where("id <> root").select(F.greatest("id", "root").alias("id"),
                                                   F.least("id", "root").alias("root")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select("id", F.col("root").alias("component_id"))
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.min("root").alias("low")).withColumn("low", F.least("id", "low"))
        large = (both.join(lowest, "id").where(F.col("root") > F.col("id"))
                 .select(F.col("root").alias("id"), F.col("low").alias("root")).distinct())
        lowest = large.groupBy("id").agg(F.min("root").alias("low"))
        small = large.join(lowest, "id")
        edges = reuse(small.select("id", F.col("low").alias("root"))
                      .unionByName(small.select(F.col("root").alias("id"), F.col("low").alias("root")))
                      .where("id <> root").distinct())
