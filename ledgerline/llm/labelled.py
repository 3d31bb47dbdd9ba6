"""A bounded sample of labelled texts, from which the text classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are scored whole, but not learned from, which bounds what the driver holds.
MAX_CHARS = 20_000


def remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` equal folds a document belongs to, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, bound: int) -> list[tuple[str, int]]:
    """Texts with their label 0 or 1, at most ``bound`` of them, picked by a hash of doc_id.

    Rows without an id or a label and texts without a word or over ``MAX_CHARS`` are left out.
    The result is the same on every run.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1))
             .groupBy("doc_id").agg(F.max(target).cast("int").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
    texts = (docs.select("doc_id", "text").where(F.length("text").between(1, MAX_CHARS))
             .join(F.broadcast(chosen), "doc_id"))
    rows = texts.select("doc_id", "text", "label").collect()
    return [(r["text"], r["label"]) for r in sorted(rows)]
