"""Small DataFrame helpers used across jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; columns a frame lacks become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def combine_rows(frames: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with distinct columns into a single row.

    Each input is an aggregate with exactly one row. They are stacked and folded
    with ``first(ignorenulls)``, which avoids a cross join between scalars.
    """
    cols: list[str] = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    stacked = union_all(frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The bound is checked with one short job that reads at most ``max_rows + 1``
    rows; above it the frame is returned unchanged and Spark picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
