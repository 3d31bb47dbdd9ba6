"""Text quality by logistic regression over hashed word n-grams, trained with FTRL updates.

A text is the bag of its words, pairs of words and pairs of word forms, each hashed to one
weight; its score is the mean of their weights. The model is a single sparse vector.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.llm.labelled import labelled_sample, remainder
from ledgerline.llm.tokenizing import forget_encoders, slices
from ledgerline.session import ship_package
from ledgerline.sources.tables import read_table

BITS = 18
SIZE = 1 << BITS
# Labelled texts to learn from.
SAMPLE = 12_000
# A text's n-grams share this much weight, whatever its length.
SCALE = 12.0
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7

_TOKENS = re.compile(r"\w+|[^\w\s]+")
_KNOWN_WORDS = 200_000


class _Words(dict):
    """Hash of each word and of its form, computed once."""

    def __missing__(self, word: str) -> int:
        if not word[0].isalnum():
            form = word
        elif word.isdigit():
            form = "9"
        else:
            form = "A" if word.isupper() and len(word) > 1 else "a"
        value = zlib.crc32(word.encode()) << 32 | zlib.crc32(b"form " + form.encode())
        if len(self) < _KNOWN_WORDS:
            self[word] = value
        return value


_WORDS = _Words()


def ngrams(text: str) -> np.ndarray:
    """Hashed n-grams of a text, with repeats; an empty text has one of its own."""
    words = _TOKENS.findall(text)
    if not words:
        return np.zeros(1, np.int64)
    both = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    word, form = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    # A word said twice in a row has a form of its own.
    form[1:][word[1:] == word[:-1]] = 1
    pairs = word[1:] * np.uint64(0x9E3779B1) + word[:-1]
    forms = form[1:] * np.uint64(0x85EBCA6B) + form[:-1]
    found = np.concatenate([word, form, pairs ^ pairs >> np.uint64(29), forms ^ forms >> np.uint64(31)])
    return (found % np.uint64(SIZE - 1)).astype(np.int64) + 1


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts, in half the usual memory."""
    found, counts = np.unique(ngrams(text), return_counts=True)
    return found.astype(np.int32), counts.astype(np.float32)


def train(samples: list[tuple[str, int]], passes: int = 4, rate: float = 0.3, smooth: float = 1.0,
          l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Weights learned with follow-the-regularised-leader updates, one text at a time."""
    sums, squares = np.zeros(SIZE), np.zeros(SIZE)
    share = np.mean([label for _, label in samples]) if samples else 0.5
    features = [_counted(text) for text, _ in samples]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((smooth + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(samples)).tolist():
            at, counts = features[i]
            label = samples[i][1]
            values = counts * (SCALE / counts.sum())
            w = weights(at)
            error = 1 / (1 + np.exp(-np.dot(w, values))) - label
            # Both labels weigh the same in total.
            error *= 0.5 / max(share if label else 1 - share, 1e-3)
            gradient = error * values
            grown = squares[at] + gradient**2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None)).astype(np.float32)


def score(text: str, weights: np.ndarray) -> float:
    """Probability of label 1; a very long text is read in slices."""
    total, count = 0.0, 0
    for part in slices(text):
        found = ngrams(part)
        total += float(weights[found].sum(dtype=np.float64))
        count += len(found)
    return float(1 / (1 + np.exp(-SCALE * total / count)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs``, which needs a text, with ``score`` from 0 to 1 for each whole text; a column
    named score is replaced.

    A null text is scored like an empty one. Nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            scores = [score(t or "", weights) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))


def learned_weights(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights from labelled rows outside the held-out fold."""
    open_rows = labels.where(remainder("doc_id", FOLDS) != HELD_OUT)
    return train(labelled_sample(docs, open_rows, "quality", sample))


# --------------------------------------------------------------------------- jobs

def quality_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document, with the fold that no label was learned from."""
    docs = read_table(spark, base, "documents")
    weights = learned_weights(docs, read_table(spark, base, "labels"))
    return score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
