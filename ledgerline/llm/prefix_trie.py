"""Prefix trie of conversations: which openings are shared, by how many, and what caching them saves.

Every turn gets an id of fixed width, so a conversation is one byte string and a shared opening is a
common prefix of such strings. The strings are dealt to tasks in sorted order, and each task holds its
share in an adaptive radix tree. Only prefixes of a share's first or last string can also occur
elsewhere; these few are passed on as parts and joined afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast
from ledgerline.session import reuse, ship_package

# A turn id: four bytes for the length of the text, then twelve of the turn's digest, all big-endian.
WIDTH = 16
# Conversation ids in one part of a list that several tasks share.
IDS_PER_PART = 50_000
# Turns that one task holds in its tree.
TURNS_PER_TASK = 500_000
# Openings shared between tasks that may be sent to all of them, about 60 bytes each.
MAX_BROADCAST = 200_000


# ------------------------------------------------------------------------- adaptive radix tree

class Node:
    """A branch of the tree: ``prefix`` (compressed path), children by their next byte, and the
    conversations that end here.

    Children are kept in one of four layouts and move to the next one when it is full: up to 4 or
    16 sorted bytes beside their nodes, up to 48 nodes behind an index of 256 bytes, or 256 places.
    """

    __slots__ = ("prefix", "size", "keys", "nodes", "ends")

    def __init__(self, prefix: bytes):
        self.prefix = prefix
        self.size = 4
        self.keys = bytearray()
        self.nodes: list[Node | None] = []
        self.ends: list[int] | None = None

    def child(self, byte: int) -> Node | None:
        if self.size <= 16:
            at = self.keys.find(byte)
            return self.nodes[at] if at >= 0 else None
        if self.size == 48:
            at = self.keys[byte]
            return self.nodes[at - 1] if at else None
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one that is there."""
        if self.size <= 16:
            at = bisect_left(self.keys, byte)
            if at < len(self.keys) and self.keys[at] == byte:
                self.nodes[at] = node
                return
            if len(self.keys) < self.size:
                self.keys.insert(at, byte)
                self.nodes.insert(at, node)
                return
            self._grow()
            self.put(byte, node)
        elif self.size == 48:
            at = self.keys[byte]
            if at:
                self.nodes[at - 1] = node
            elif len(self.nodes) < 48:
                self.nodes.append(node)
                self.keys[byte] = len(self.nodes)
            else:
                self._grow()
                self.put(byte, node)
        else:
            self.nodes[byte] = node

    def _grow(self) -> None:
        if self.size == 4:
            self.size = 16
        elif self.size == 16:
            index = bytearray(256)
            for at, byte in enumerate(self.keys):
                index[byte] = at + 1
            self.size, self.keys = 48, index
        else:
            self.nodes = [self.nodes[at - 1] if at else None for at in self.keys]
            self.size, self.keys = 256, bytearray()

    def children(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


def common_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    low, high = 0, end
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class RadixTree:
    """Byte strings with the conversations that they belong to."""

    def __init__(self):
        self.root = Node(b"")

    def add(self, key: bytes, conv_id: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                child = Node(key[at:])
                node.put(key[at], child)
                node = child
                break
            shared = common_length(child.prefix, key[at:at + len(child.prefix)])
            if shared < len(child.prefix):  # the paths part inside a compressed path
                upper = Node(child.prefix[:shared])
                child.prefix = child.prefix[shared:]
                upper.put(child.prefix[0], child)
                node.put(key[at], upper)
                child = upper
            node, at = child, at + shared
        if node.ends is None:
            node.ends = []
        node.ends.append(conv_id)


# --------------------------------------------------------------------------- one task's share

PARTS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("edge", pa.bool_()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("bytes", pa.int64()), ("ends_sha256", pa.string()),
    ("ends", pa.list_(pa.struct([("first", pa.int64()), ("ids", pa.string())])))])
PART_SCHEMA = ("node binary, parent binary, depth long, edge boolean, conv_id long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, bytes long, ends_sha256 string, "
               "ends array<struct<first:long,ids:string>>")


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


@dataclass
class _Visit:
    """A node whose subtree is being summed up."""

    path: bytes
    names: list[bytes]  # of the openings that end between the parent's path and this one's end
    children: Iterator[Node]
    ends: list[int]
    convs: int = 0
    low: int | None = None
    closed: int = 0  # children that no other task has a part of
    edges: int = 0
    leaves: int = 0
    saved: int = 0
    waiting: list[dict] = field(default_factory=list)  # rows that lack their parent's smallest id


def _visit(node: Node, path: bytes, name: bytes) -> _Visit:
    whole, names = path + node.prefix, []
    for at in range(len(path) // WIDTH * WIDTH, len(whole) - WIDTH + 1, WIDTH):
        name = hashlib.blake2b(name + whole[at:at + WIDTH], digest_size=16).digest()
        names.append(name)
    return _Visit(whole, names, node.children(), sorted(node.ends or []))


def tree_rows(tree: RadixTree, first: bytes, last: bytes) -> Iterator[dict]:
    """One row per opening in the tree, which holds the strings from ``first`` to ``last``.

    Openings of these two are edges: other tasks can hold parts of them. Their sums leave out children
    that are edges too, and they list their conversations instead of hashing them.
    """
    root = _visit(tree.root, b"", b"")
    root.names = [b""]
    stack, names = [root], [b""]
    while stack:
        top = stack[-1]
        child = next(top.children, None)
        if child is not None:
            below = _visit(child, top.path, names[-1])
            names.extend(below.names)
            stack.append(below)
            continue
        stack.pop()
        top.convs += len(top.ends)
        if top.ends:
            top.low = top.ends[0] if top.low is None else min(top.low, top.ends[0])
        shared = max(common_length(top.path, first), common_length(top.path, last)) // WIDTH
        deepest = len(top.path) // WIDTH
        for depth in range(deepest, deepest - len(top.names), -1):
            edge = depth <= shared
            size = int.from_bytes(top.path[(depth - 1) * WIDTH:][:4], "big") if depth else 0
            if not edge:
                top.leaves = top.leaves or 1
                top.saved += (top.convs - 1) * size
            name = names.pop()
            for row in top.waiting:
                row["parent_conv_id"] = None if edge else top.low
                row["parent"] = name if edge else None
                yield row
            top.waiting = [{
                "node": name, "depth": depth, "edge": edge, "conv_id": top.low, "n_convs": top.convs,
                "n_children": top.closed + (0 if edge else top.edges), "n_leaves": top.leaves, "saved_tokens": top.saved,
                "bytes": size, "ends_sha256": None if edge else hashlib.sha256(_joined(top.ends).encode()).hexdigest(),
                "ends": [{"first": top.ends[i], "ids": _joined(top.ends[i:i + IDS_PER_PART])}
                         for i in range(0, len(top.ends), IDS_PER_PART)] if edge else None}]
            top.ends = []
            # Seen from the opening one turn shorter, this one is a single child.
            top.closed, top.edges = (0, 1) if edge else (1, 0)
            if edge:
                top.leaves = top.saved = 0
        if stack:
            over = stack[-1]
            over.convs += top.convs
            over.low = top.low if over.low is None else min(over.low, top.low)
            over.closed += top.closed
            over.edges += top.edges
            over.leaves += top.leaves
            over.saved += top.saved
            over.waiting += top.waiting
        else:
            yield from top.waiting


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree, first, last = RadixTree(), None, b""
    for batch in batches:
        for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            first = key if first is None else min(first, key)
            last = max(last, key)
            tree.add(key, conv_id)
    if first is None:
        return
    rows = tree_rows(tree, first, last)
    while some := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(some, schema=PARTS)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's whole list, from its parts in order; one part is held at a time."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        if done:
            names, digests = zip(*done)
            yield pa.record_batch([pa.array(names, pa.binary()), pa.array(digests)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


# --------------------------------------------------------------------------------- all shares

def turn_id(role: Column, text: Column) -> Column:
    """Sixteen bytes that stand for a turn. Equal turns have equal ids, and null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    return F.unhex(F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), F.substring(digest, 1, 24)))


def gather_turns(table: DataFrame) -> DataFrame:
    """(conv_id, turns) of a table with conv_id, turn, role and text; only turn ids leave the scan.

    Turns are ordered by ``turn``, null first; turns with the same number by their ids.
    """
    turn = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"))
    return table.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn))["id"].alias("turns"))


def _join_edges(parts: DataFrame) -> DataFrame:
    """Final rows of the openings that several tasks can hold parts of.

    Subtrees are summed up by doubling: after step i, a node has the sums of all edges fewer than 2**i
    levels below it, so the number of steps grows with the logarithm of the depth.
    """
    sums = parts.groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    sums = reuse(sums)
    more = sums.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    sums = (sums.join(more, "node", "left")
            .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
            .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("bytes"))
            .withColumn("up", F.col("parent")))
    deepest = sums.agg(F.max("depth")).first()[0] or 0
    for _ in range(deepest.bit_length()):
        sums = reuse(sums)
        gained = (sums.where("up is not null").groupBy(F.col("up").alias("node"))
                  .agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("more")))
        jump = sums.select(F.col("node").alias("up"), F.col("up").alias("next"))
        sums = (sums.join(gained, "node", "left").join(jump, "up", "left")
                .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("leaves", F.lit(0)))
                .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("more", F.lit(0)))
                .withColumn("up", F.col("next")).drop("leaves", "more", "next"))
    lists = (parts.select("node", F.explode("ends").alias("part")).select("node", "part.first", "part.ids")
             .repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_lists, "node binary, ends_sha256 string"))
    return sums.drop("up").join(lists, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening: the first d turns of a conversation, from d = 0 on.

    ``conversations``: conv_id and turns, an array of turn ids in order (see ``gather_turns``); other columns
    are ignored. Returns conv_id (the smallest conversation that starts so), depth, parent_conv_id (the same
    of the opening one turn shorter; null for the root), n_convs, n_children, n_leaves (openings, from this one
    down, that nothing continues), saved_tokens (text bytes that needn't be read again if each opening from this
    one down is read once) and ends_sha256 (digest of the ids of the conversations that end here, ascending,
    joined by commas).

    A conversation with null or no turns ends at the root. Rows without conv_id are left out; rows that repeat
    a conv_id count as conversations of their own. An empty table gives no rows, not even a root. A task holds
    16 bytes for each turn of a conversation, however long it is.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    key = F.unhex(F.array_join(F.transform(F.coalesce("turns", F.array().cast("array<binary>")), F.hex), ""))
    keys = reuse(conversations.where("conv_id is not null").select(key.alias("key"), F.col("conv_id").cast("long").alias("conv_id")))
    turns = keys.agg(F.sum(F.octet_length("key") / WIDTH + 1)).first()[0] or 0
    tasks = max(int(turns // TURNS_PER_TASK) + 1, spark.sparkContext.defaultParallelism)
    parts = reuse(keys.repartitionByRange(tasks, "key", "conv_id").mapInArrow(_build, PART_SCHEMA))
    edges = reuse(_join_edges(parts.where("edge")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = parts.where("not edge")
    # Below an edge, the parent's smallest id can come from another task. Edges are few: two paths a task.
    above = bounded_broadcast(edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), MAX_BROADCAST)
    below = (inner.where("parent is not null").drop("parent_conv_id").select("parent", *[c for c in columns if c != "parent_conv_id"])
             .unionByName(edges.select("parent", *[c for c in columns if c != "parent_conv_id"])))
    return inner.where("parent is null").select(columns).unionByName(below.join(above, "parent", "left").select(columns))
