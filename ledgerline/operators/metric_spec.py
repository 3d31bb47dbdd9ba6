"""Agreed metric definitions compiled to DataFrame aggregations.

A :class:`MetricSpec` states a metric the way a business definition does: a
numerator over a denominator, a row filter, the grain it is reported at, and
optionally fixed bands of a measure (every band present in the result, empty
ones included). :func:`compute` turns it into one filtered ``groupBy().agg()``;
the same spec can be computed on warehouse tables and on raw sources to check
one route against the other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Band:
    """A labelled half-open interval [low, high) of a measure; None means unbounded."""

    label: str
    low: float | None = None
    high: float | None = None


@dataclass
class MetricSpec:
    name: str
    numerator: str | Column
    denominator: str | Column | None = None
    where: str | Column | None = None
    grain: list[str] = field(default_factory=list)
    band_of: str | Column | None = None
    bands: list[Band] = field(default_factory=list)
    scale: float = 1.0
    digits: int | None = 2
    extra: dict[str, str | Column] = field(default_factory=dict)


def _col(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def band_label(measure: Column, bands: list[Band]) -> Column:
    expr = None
    for b in bands:
        cond = F.lit(True)
        if b.low is not None:
            cond = cond & (measure >= b.low)
        if b.high is not None:
            cond = cond & (measure < b.high)
        expr = F.when(cond, b.label) if expr is None else expr.when(cond, b.label)
    return expr


def compute(spec: MetricSpec, df: DataFrame) -> DataFrame:
    """Rows of (grain..., [band], numerator, denominator, <name>, extras...)."""
    rows = df.where(_col(spec.where)) if spec.where is not None else df
    keys = [F.col(g) for g in spec.grain]
    if spec.bands:
        rows = rows.withColumn("band", band_label(_col(spec.band_of), spec.bands)).where(F.col("band").isNotNull())
        keys.append(F.col("band"))
    aggs = [_col(spec.numerator).alias("numerator")]
    if spec.denominator is not None:
        aggs.append(_col(spec.denominator).alias("denominator"))
    aggs += [_col(e).alias(k) for k, e in spec.extra.items()]
    g = rows.groupBy(*keys).agg(*aggs)
    value = F.col("numerator").cast("double")
    if spec.denominator is not None:
        value = F.try_divide(value * spec.scale, F.col("denominator"))
    else:
        value = value * spec.scale
    if spec.digits is not None:
        value = F.round(value, spec.digits)
    g = g.withColumn(spec.name, value)
    if spec.bands:
        spark = df.sparkSession
        labels = spark.createDataFrame([(b.label,) for b in spec.bands], "band string")
        g = labels.join(g, "band", "left")
    return g
