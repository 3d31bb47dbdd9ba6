"""Near-duplicate vectors by binary codes of randomly rotated vectors.

A vector is turned at random, once, and the signs of its coordinates are stored as bits, with
its exact inner product with that code as a correction factor. The code of one vector then gives an unbiased
estimate of its cosine with another, and a bound on the error. Only pairs whose bound reaches
the threshold are computed from the vectors themselves, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.links import (LINK_SCHEMA, block_counts, by_pair, components, deal_block_pairs, link_rows)
from ledgerline.session import reuse, ship_package
from ledgerline.sources.tables import read_table

COSINE = 0.93
BLOCK_ROWS = 4096
# Rows of one block whose estimates are held at a time.
ROWS_AT_ONCE = 512


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit vectors, their codes of +-1/sqrt(dim), and each one's cosine with its code."""
    turned = unit @ rotation(unit.shape[1])
    codes = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return turned.astype(np.float32), codes.astype(np.float32), np.einsum("ij,ij->i", turned, codes)


def estimate(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of all cosines between ``turned`` and the coded vectors, and the
    largest error of each for a pair with cosine c, as a multiple of sqrt(1 - c * c)."""
    return turned @ (codes / factors[:, None].astype(np.float32)).T, np.sqrt(1 - factors**2) / factors


def unpack(bits: list[bytes], dim: int) -> np.ndarray:
    """The codes of +-1/sqrt(dim) that stored bits stand for."""
    packed = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)
    return (np.unpackbits(packed, axis=1, count=dim) * np.float32(2) - 1) / np.float32(np.sqrt(dim))


def unit_vectors(values: np.ndarray) -> np.ndarray:
    unit = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return unit / np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]


def close_pairs(one: np.ndarray, two: np.ndarray, codes: np.ndarray, factors: np.ndarray,
                cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``one`` and ``two`` (unit vectors in double precision) of all pairs with at
    least this cosine. ``codes`` and ``factors`` are those stored for ``two``."""
    turned = (one @ rotation(one.shape[1])).astype(np.float32)
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(one), ROWS_AT_ONCE):
        guess, error = estimate(turned[at:at + ROWS_AT_ONCE], codes, factors)
        # A pair at the threshold can't be estimated lower than this, so none is lost.
        a, b = np.nonzero(guess >= (cosine - error * np.sqrt(max(0.0, 1 - cosine**2)) - 1e-4)[None, :])
        a += at
        for part in range(0, len(a), 1 << 18):
            i, j = a[part:part + (1 << 18)], b[part:part + (1 << 18)]
            close = np.einsum("ij,ij->i", one[i], two[j]) >= cosine
            found_a.append(i[close])
            found_b.append(j[close])
    return np.concatenate(found_a), np.concatenate(found_b)


CODED_SCHEMA = "id long, group long, blocks int, copies long, vector array<double>, code binary, factor double"


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the code and correction factor of each vector, the last column."""
    for batch in batches:
        vectors = batch.column(batch.num_columns - 1)
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        starts, values = np.cumsum(sizes) - sizes, vectors.flatten().to_numpy()
        codes, factors = np.empty(len(sizes), object), np.empty(len(sizes))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            _, signs, factors[rows] = encode(unit_vectors(values[starts[rows][:, None] + np.arange(size)]))
            for row, bits in zip(rows, np.packbits(signs > 0, axis=1)):
                codes[row] = bits.tobytes()
        yield pa.record_batch([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors)],
                              [*batch.schema.names, "code", "factor"])


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_pair(batches):
            ids, weights = rows["id"].to_numpy(), rows["copies"].to_numpy()
            unit = unit_vectors(rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
            codes, factors = unpack(rows["code"].to_pylist(), unit.shape[1]), rows["factor"].to_numpy()
            if rows["first"][0] == rows["second"][0]:
                a, b = close_pairs(unit, unit, codes, factors, cosine)
                once = a < b
                a, b = a[once], b[once]
            else:
                side = rows["second_side"].to_numpy()
                one, two = np.flatnonzero(~side), np.flatnonzero(side)
                a, b = close_pairs(unit[one], unit[two], codes[two], factors[two], cosine)
                a, b = one[a], two[b]
            if len(a):
                yield link_rows(ids, weights, a, b)
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of the same label with a cosine of ``cosine`` or more, and find the groups.

    ``vectors``: vec_id, embedding, label; other columns are ignored. Returns one row per input
    row: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable
    by links, its own included) and kept (vec_id = component_id). Vectors that are null, empty,
    zero or hold a null or non-finite number, and rows without label or vec_id, link with
    nothing; so do vectors of different lengths. Equal vectors are compared once. Rows that
    repeat a vec_id count as vectors of their own and are kept or dropped together. An empty
    table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector"))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    # -0.0 and 0.0 are the same number, but not the same bytes.
    plain = F.transform("vector", lambda x: x + F.lit(0.0))
    rows = rows.withColumn("vector", F.when(sound, plain))
    group = F.xxhash64("label", F.size("vector"))
    keyed = reuse(rows.select("vec_id", F.when(F.col("vector").isNotNull(), group).alias("group"), "vector",
                              F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(
                                  ",", F.col("label").cast("string"), F.col("vector").cast("array<string>")), 256))
                              .alias("value")))
    classes = reuse(keyed.where("value is not null").groupBy("value")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("group").alias("group"),
                         F.first("vector").alias("vector")))
    members = classes.join(block_counts(classes, BLOCK_ROWS), "group").select("id", "group", "blocks", "copies", "vector")
    members = members.mapInArrow(_with_codes, CODED_SCHEMA)
    links = reuse(deal_block_pairs(members).mapInArrow(_compare(cosine), LINK_SCHEMA))
    found = (classes.select("value", "id", "copies")
             .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(components(links.select("id", "root")), "id", "left")
             .where("copies > 1 or links is not null")
             .select("value", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "value").join(found, "value", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


# --------------------------------------------------------------------------- jobs

def near_duplicate_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicate_vectors(read_table(spark, base, "embeddings"))
