"""Toxicity by a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word enters as a vector of its own, if it is common
in the training texts, and by the vectors of its letter groups, which also cover words
never seen. A text is as toxic as its most toxic window; windows overlap and cover all of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.llm.labelled import labelled_sample, remainder
from ledgerline.llm.tokenizing import forget_encoders
from ledgerline.session import ship_package
from ledgerline.sources.tables import read_table

WINDOW = 64  # words
STRIDE = 48
HIDDEN = 8  # units in each direction
WORD_DIM, LETTER_DIM = 12, 8
# Groups of this many bytes, word edges included, are hashed to so many vectors.
GROUP_BYTES = (3, 5, 7)
LETTER_GROUPS = 1 << 15
# Words with a vector of their own occur in at least this many training texts.
COMMON = 8
# Share of words that a training window leaves blank, so that no single one decides.
DROPPED = 0.2
# Labelled texts to learn from.
SAMPLE = 5_000
UPDATES = 400
# How many false alarms one missed toxic text is worth at the threshold.
MISS_COST = 4
BATCH = 128
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5
# Characters, windows and distinct words that are read at a time.
READ_CHARS = 4 << 20
READ_WINDOWS = 1024
READ_WORDS = 20_000

_WORDS = re.compile(r"\w+")


def windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over all of ``ids``; the last one is filled with 0, the blank word."""
    count = max(1, -(-(len(ids) - WINDOW) // STRIDE) + 1)
    full = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
    full[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(full, WINDOW)[::STRIDE]


def word_windows(text: str, number: dict[str, int]) -> np.ndarray:
    """Windows over the words of a text; ``number`` gives each new word the next number."""
    return windows(np.array([number.setdefault(w, len(number)) for w in _WORDS.findall(text.lower())], np.int32))


@dataclass
class Network:
    """Parameters by name, and the rows of common words in ``word``."""

    common: dict[str, int]
    p: dict[str, np.ndarray]


class Lexicon:
    """Distinct words with their rows in the word vectors and their letter groups."""

    def __init__(self, words: list[str], common: dict[str, int]):
        self.rows = np.array([common.get(w, 0) for w in words])
        marked = [b"<" + w.encode() + b">" for w in words]
        letters = np.frombuffer(b"".join(marked) + bytes(max(GROUP_BYTES)), np.uint8).astype(np.uint32)
        sizes = np.array([len(m) for m in marked])
        total = int(sizes.sum())
        word = np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(total)  # bytes to the word's end
        code = np.zeros(total, np.uint32)
        groups, owners = [], []
        for i in range(max(GROUP_BYTES)):
            code = code * np.uint32(0x01000193) + letters[i:i + total] + np.uint32(1)
            if i + 1 in GROUP_BYTES:
                # Every word has its shortest groups, cut off at its end if need be.
                inside = left > i if i + 1 > min(GROUP_BYTES) else left > 1
                groups.append((code[inside] ^ code[inside] >> np.uint32(15)) % np.uint32(LETTER_GROUPS))
                owners.append(word[inside])
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.groups = np.concatenate(groups)[order].astype(np.int64)
        self.counts = np.bincount(np.concatenate(owners), minlength=len(words))
        self.starts = np.cumsum(self.counts) - self.counts
        self.scale = (1 / np.sqrt(self.counts)).astype(np.float32)[:, None]

    def vectors(self, p: dict[str, np.ndarray]) -> np.ndarray:
        letters = np.add.reduceat(p["letter"][self.groups], self.starts, axis=0) * self.scale
        return np.concatenate([p["word"][self.rows], letters], axis=1)


def word_gates(words: list[str], net: Network) -> np.ndarray:
    """What distinct words add to the gates in each direction. Words are read some thousand at
    a time, as their letter groups take much memory."""
    gates = np.empty((2, len(words), 3 * HIDDEN), np.float32)
    for at in range(0, len(words), READ_WORDS):
        vectors = Lexicon(words[at:at + READ_WORDS], net.common).vectors(net.p)
        for i in (0, 1):
            gates[i, at:at + READ_WORDS] = vectors @ net.p["in"][i] + net.p["bias"][i]
    return gates


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_windows(inputs: np.ndarray, p: dict[str, np.ndarray], keep: bool = False):
    """Logit of each window. ``inputs``: (time, window, vector), projected to the gates here.

    Both directions run side by side in the first axis of the states.
    """
    steps, size = inputs.shape[:2]
    gates = np.stack([inputs @ p["in"][0], inputs[::-1] @ p["in"][1]], axis=1) + p["bias"][:, None]
    return _recur(gates, steps, size, p, keep)


def _recur(gates: np.ndarray, steps: int, size: int, p: dict[str, np.ndarray], keep: bool):
    h = np.zeros((2, size, HIDDEN), np.float32)
    states = np.empty((steps + 1, 2, size, HIDDEN), np.float32)
    states[0] = 0
    trace = []
    for t in range(steps):
        back = h @ p["state"]
        both = _sigmoid(gates[t, :, :, :2 * HIDDEN] + back[:, :, :2 * HIDDEN])
        update, reset = both[:, :, :HIDDEN], both[:, :, HIDDEN:]
        new = np.tanh(gates[t, :, :, 2 * HIDDEN:] + reset * back[:, :, 2 * HIDDEN:])
        if keep:
            trace.append((update, reset, new, back[:, :, 2 * HIDDEN:]))
        h = new + update * (h - new)
        states[t + 1] = h
    # The backward direction read the last word first.
    read = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)
    attention = read @ p["attend"]
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", attention, read)
    logits = pooled @ p["out"] + p["shift"][0]
    return (logits, states, trace, read, attention, pooled) if keep else logits


def gradients(inputs: np.ndarray, labels: np.ndarray,
              p: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the log loss by parameter, and by input vector."""
    steps, size = inputs.shape[:2]
    logits, states, trace, read, attention, pooled = read_windows(inputs, p, keep=True)
    wrong = (_sigmoid(logits) - labels) / size
    g = {"shift": np.array([wrong.sum()]), "out": pooled.T @ wrong}
    d_pooled = wrong[:, None] * p["out"]
    d_att = np.einsum("bh,tbh->tb", d_pooled, read)
    d_att = attention * (d_att - (attention * d_att).sum(axis=0))
    g["attend"] = np.einsum("tb,tbh->h", d_att, read)
    d_read = attention[:, :, None] * d_pooled + d_att[:, :, None] * p["attend"]
    d_states = np.stack([d_read[:, :, :HIDDEN], d_read[::-1, :, HIDDEN:]], axis=1)
    d_gates = np.empty((steps, 2, size, 3 * HIDDEN), np.float32)
    g["state"] = np.zeros_like(p["state"])
    d_h = np.zeros((2, size, HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        update, reset, new, back = trace[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - update) * (1 - new * new)
        d_update = d_h * (states[t] - new) * update * (1 - update)
        d_reset = d_new * back * reset * (1 - reset)
        d_gates[t] = np.concatenate([d_update, d_reset, d_new], axis=2)
        d_back = np.concatenate([d_update, d_reset, d_new * reset], axis=2)
        g["state"] += states[t].transpose(0, 2, 1) @ d_back
        d_h = d_h * update + d_back @ p["state"].transpose(0, 2, 1)
    g["bias"] = d_gates.sum(axis=(0, 2))
    flat, turned = inputs.reshape(-1, inputs.shape[2]), inputs[::-1].reshape(-1, inputs.shape[2])
    ahead, behind = (d_gates[:, i].reshape(-1, 3 * HIDDEN) for i in (0, 1))
    g["in"] = np.stack([flat.T @ ahead, turned.T @ behind])
    d_inputs = d_gates[:, 0] @ p["in"][0].T + (d_gates[:, 1] @ p["in"][1].T)[::-1]
    return g, d_inputs


def train(samples: list[tuple[str, int]], updates: int = UPDATES, seed: int = 0) -> Network:
    """Learn from whole texts: each update reads, of every text in the batch, the window that
    looked most toxic when the text was last read in full."""
    rng = np.random.default_rng(seed)
    labels = np.array([y for _, y in samples], np.float32)
    # Words become numbers at once, as lists of strings would fill the driver.
    number = {"": 0}
    cut = [word_windows(text, number) for text, _ in samples]
    every = list(number)
    texts_with = np.bincount(np.concatenate([[0], *map(np.unique, cut)]).astype(np.int64), minlength=len(every))
    common = {w: i + 1 for i, w in enumerate(sorted(w for w, n in zip(every, texts_with.tolist()) if w and n >= COMMON))}
    size = {"word": (len(common) + 1, WORD_DIM), "letter": (LETTER_GROUPS, LETTER_DIM),
            "in": (2, WORD_DIM + LETTER_DIM, 3 * HIDDEN), "state": (2, HIDDEN, 3 * HIDDEN),
            "bias": (2, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "shift": (1,)}
    # Vectors start at zero, so what was never learned says nothing.
    spread = {"in": 0.4, "state": 0.3, "out": 0.3, "attend": 0.1}
    p = {k: (rng.normal(0, 1, s) * spread.get(k, 0)).astype(np.float32) for k, s in size.items()}
    if not samples or not 0 < labels.mean() < 1:
        # Nothing to tell apart: every text gets the share of label 1.
        p["out"][:] = 0
        p["shift"][:] = 6 * (2 * labels.mean() - 1) if samples else -1
        return Network(common, p)
    owner = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    first = np.concatenate([[0], np.cumsum([len(c) for c in cut])])
    flat = np.concatenate(cut)
    chosen = np.array([rng.integers(a, b) for a, b in zip(first, first[1:])])
    yes, no = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, updates + 1):
        if step % (updates // 5) == 0 and step < updates:
            logits = window_logits(flat, word_gates(every, Network(common, p)), p)
            best = np.full(len(cut), -np.inf)
            np.maximum.at(best, owner, logits)
            top = np.flatnonzero(logits >= best[owner])
            chosen[owner[top]] = top
        # Half of each batch is toxic; the shift below undoes that.
        batch = np.concatenate([rng.choice(yes, BATCH // 2), rng.choice(no, BATCH // 2)])
        read = np.where(rng.random((BATCH, WINDOW)) < DROPPED, 0, flat[chosen[batch]])
        words, where = np.unique(read.T, return_inverse=True)
        part = Lexicon([every[i] for i in words], common)
        vectors = part.vectors(p)
        g, d_inputs = gradients(vectors[where.reshape(WINDOW, BATCH)], labels[batch], p)
        d = np.zeros_like(vectors)
        np.add.at(d, where.reshape(-1), d_inputs.reshape(-1, d.shape[1]))
        g["word"], g["letter"] = np.zeros_like(p["word"]), np.zeros_like(p["letter"])
        np.add.at(g["word"], part.rows, d[:, :WORD_DIM])
        np.add.at(g["letter"], part.groups, np.repeat(d[:, WORD_DIM:] * part.scale, part.counts, axis=0))
        rate = 0.01 * min(1, 2 * (1 - step / (updates + 1)))
        for k in p:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            # Vectors share one scale, so a word seen once moves less than a telling one.
            power = g[k] ** 2 if k not in ("word", "letter") else (g[k] ** 2).max()
            square[k] = 0.99 * square[k] + 0.01 * power
            move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            p[k] = (p[k] * (1 - 1e-4) - (10 if k in ("word", "letter") else 1) * rate * move).astype(np.float32)
    share = labels.mean()
    p["shift"] += np.log(MISS_COST * share / (1 - share))
    return Network(common, p)


def window_logits(flat: np.ndarray, gates: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    """Logits of windows of word numbers, from the gate inputs of each word."""
    found = []
    for at in range(0, len(flat), READ_WINDOWS):
        ids = flat[at:at + READ_WINDOWS].T
        both = np.stack([gates[0][ids], gates[1][ids[::-1]]], axis=1)
        found.append(_recur(both, WINDOW, ids.shape[1], p, keep=False))
    return np.concatenate(found)


def score_texts(texts: list[str], net: Network) -> np.ndarray:
    """Probability of label 1 for each whole text: that of its most toxic window."""
    number = {"": 0}
    cut = [word_windows(text, number) for text in texts]
    logits = window_logits(np.concatenate(cut), word_gates(list(number), net), net.p)
    starts = np.cumsum([0, *(len(c) for c in cut[:-1])])
    return _sigmoid(np.maximum.reduceat(logits, starts).astype(np.float64))


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """``docs``, which needs a text, with ``score`` from 0 to 1 for each whole text; a column
    named score is replaced. A null text is scored like an empty one. Nothing is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // READ_CHARS
            groups = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1)
            scores = np.concatenate([score_texts([texts[i] for i in g], net) for g in groups if len(g)] or [[]])
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))


def learned_network(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """A network from labelled rows outside the held-out fold."""
    open_rows = labels.where(remainder("doc_id", FOLDS) != HELD_OUT)
    return train(labelled_sample(docs, open_rows, "toxic", sample))


# --------------------------------------------------------------------------- jobs

def toxicity_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document, with the fold that no label was learned from."""
    docs = read_table(spark, base, "documents")
    net = learned_network(docs, read_table(spark, base, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), net).select(
        "doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
