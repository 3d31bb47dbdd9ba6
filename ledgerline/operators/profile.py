"""Profiles of source tables: rows, repeated rows, nulls and distinct values per column.

Each table is profiled by one wide aggregate (all columns at once) that is then
turned into long form, one row per (table, column); the tables are stacked with a
union so a whole folder is one Spark job. Repeated whole rows need one shuffle per
table (``distinct``). Distinct counts are exact; for very wide or huge tables the
approximate profile uses HyperLogLog sketches and recounts exactly only the
columns whose estimate is small, where an exact count is cheap.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import union_all
from ledgerline.session import reuse, work_dir
from ledgerline.sources.tables import SOURCE_TABLES, read_table

NULL_FLAG_PCT = 20.0
EXACT_DISTINCT_LIMIT = 1000
COLUMN_BATCH = 20


def _q(c: str) -> F.Column:
    return F.col(f"`{c}`")


def _long(name: str, df: DataFrame, stats: dict[str, F.Column], columns: list[str]) -> DataFrame:
    """One wide aggregate turned into rows of (table_name, column_name, *stats)."""
    aggs = []
    for i, c in enumerate(columns):
        for key, fn in stats.items():
            aggs.append(fn(c).alias(f"{key}__{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"{key}__{i}").alias(key) for key in stats])
                     for i, c in enumerate(columns)])
    return wide.select(F.lit(name).alias("table_name"), F.explode(rows).alias("r")).select(
        "table_name", "r.*")


def _batched(name: str, df: DataFrame, stats: dict, columns: list[str] | None = None) -> DataFrame:
    cols = columns if columns is not None else df.columns
    parts = [_long(name, df, stats, cols[i:i + COLUMN_BATCH]) for i in range(0, len(cols), COLUMN_BATCH)]
    return union_all(parts)


def row_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count)."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for n, df in tables.items()])


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, duplicate_rows): rows minus distinct whole rows (nulls equal)."""
    parts = []
    for n, df in tables.items():
        total = df.agg(F.count(F.lit(1)).alias("c"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("d"))
        parts.append(total.select(F.lit(n).alias("table_name"), "c", F.lit(None).cast("bigint").alias("d")))
        parts.append(distinct.select(F.lit(n).alias("table_name"), F.lit(None).cast("bigint").alias("c"), "d"))
    u = union_all(parts)
    return u.groupBy("table_name").agg((F.sum("c") - F.sum("d")).cast("bigint").alias("duplicate_rows"))


NULL_STATS = {
    "null_count": lambda c: F.count_if(_q(c).isNull()),
    "rows": lambda c: F.count(F.lit(1)),
}


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    u = union_all([_batched(n, df, NULL_STATS) for n, df in tables.items()])
    pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("null_count") * 100.0 / F.col("rows"), 5))
    return u.select("table_name", "column_name", F.col("null_count").cast("bigint").alias("null_count"),
                    (F.col("rows") - F.col("null_count")).cast("bigint").alias("non_null_count"),
                    pct.alias("null_pct"), F.col("rows").alias("_rows"))


WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")
VALUE = ("number", "moment", "text")


def _value(column: str, kind: str) -> list[F.Column]:
    """A column's value for grouping, in the one of three fields that suits its type.

    Whole numbers, dates and times are grouped as they are, which is faster than by their texts;
    all other types are cast to text. Every value keeps its full precision, null stays null.
    """
    value = _q(column)
    field = "text"
    if kind in WHOLE_NUMBERS:
        field, value = "number", value.cast("long")
    elif kind == "date":
        field, value = "number", F.unix_date(value).cast("long")
    elif kind == "timestamp_ntz":
        field = "moment"
    types = dict(zip(VALUE, ("long", "timestamp_ntz", "string")))
    return [(value if f == field else F.lit(None)).cast(types[f]).alias(f) for f in VALUE]


def distinct_profile(tables: dict[str, DataFrame], count_null: bool = True) -> DataFrame:
    """Exact distinct values per column, a null counting as one value (unless
    ``count_null`` is false).

    Each table is unpivoted to (column, value) pairs and grouped once: duplicate
    pairs are combined map-side, so a column with few values costs little however
    many rows it has, and one shuffle per table serves all its columns.
    """
    parts = []
    for n, df in tables.items():
        cells = F.inline(F.array(*[F.struct(F.lit(i).alias("at"), *_value(c, kind)) for i, (c, kind) in enumerate(df.dtypes)]))
        values = df.select(cells)
        if not count_null:
            values = values.dropna("all", subset=list(VALUE))
        pairs = values.groupBy("at", *VALUE).agg(F.lit(1).alias("one"))
        counts = pairs.groupBy("at").agg(F.count(F.lit(1)).alias("distinct_count"))
        names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "at int, column_name string")
        parts.append(names.join(counts, "at", "left").select(
            F.lit(n).alias("table_name"), "column_name",
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))
    return union_all(parts)


HLL_LG_K = 14  # 2^14 registers: about 0.8 % relative standard error


def _sketchable(df: DataFrame, c: str) -> F.Column:
    """The column in a type the HLL sketch accepts (int, bigint, string, binary)."""
    t = dict(df.dtypes)[c]
    return _q(c) if t in ("int", "bigint", "string", "binary") else _q(c).cast("string")


def _approx_stats(df: DataFrame) -> dict:
    return {"approx": lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), HLL_LG_K))}


def approx_distinct_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Sketch estimate per column; columns estimated small get an exact recount.

    Estimates come from mergeable HyperLogLog sketches (about 0.8 % relative
    error; partial sketches are merged map-side, so the shuffle carries one small
    sketch per column and task). Columns whose estimate is at most twice the exact
    limit are recounted exactly in a second pass that only reads those columns (a
    low-cardinality distinct count is cheap).
    """
    est = union_all([_batched(n, df, _approx_stats(df)) for n, df in tables.items()]).collect()
    small: dict[str, list[str]] = {}
    for r in est:
        if r["approx"] <= 2 * EXACT_DISTINCT_LIMIT:
            small.setdefault(r["table_name"], []).append(r["column_name"])
    spark = next(iter(tables.values())).sparkSession
    estimates = spark.createDataFrame([(r["table_name"], r["column_name"], int(r["approx"])) for r in est],
                                      "table_name string, column_name string, approx long")
    if small:
        exact = distinct_profile({n: tables[n].select(*[_q(c) for c in cols]) for n, cols in small.items()},
                                 count_null=False).withColumnRenamed("distinct_count", "exact")
        estimates = estimates.join(exact, ["table_name", "column_name"], "left")
        value = F.coalesce(F.col("exact"), F.col("approx"))
    else:
        value = F.col("approx")
    return estimates.select("table_name", "column_name", value.cast("bigint").alias("approx_distinct"))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Full profile: one row per (table, column). Rows and nulls come from one scan."""
    spark = next(iter(tables.values())).sparkSession
    widths = F.broadcast(spark.createDataFrame([(n, len(df.columns)) for n, df in tables.items()], "table_name string, column_count int"))
    different = union_all([df.distinct().agg(F.count(F.lit(1)).alias("different")).select(F.lit(n).alias("table_name"), "different")
                           for n, df in tables.items()])
    return (null_profile(tables).join(distinct_profile(tables), ["table_name", "column_name"])
            .join(widths, "table_name").join(different, "table_name")
            .select("table_name", "column_name", F.col("_rows").alias("row_count"), "column_count",
                    (F.col("_rows") - F.col("different")).alias("duplicate_rows"), "null_count", "null_pct", "distinct_count"))


def high_null_columns(nulls: DataFrame, threshold: float = NULL_FLAG_PCT) -> DataFrame:
    share = F.col("null_count") * 100.0 / F.col("_rows")
    return (nulls.where((F.col("_rows") > 0) & (share > threshold))
            .select("table_name", "column_name", F.round(share, 5).alias("null_pct")))


# --------------------------------------------------------------------------- jobs

def read_sources(spark: SparkSession, base: str, names: list[str] | None = None):
    """Read every source; a table that fails to open is returned as an error text."""
    ok: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}
    for n in names or SOURCE_TABLES:
        try:
            df = read_table(spark, base, n)
            df.schema
            ok[n] = df
        except Exception as exc:
            errors[n] = str(exc).splitlines()[0][:500]
    return ok, errors


def profile_row_counts_job(spark: SparkSession, base: str) -> DataFrame:
    tables, _ = read_sources(spark, base)
    return row_stats(tables).select("table_name", "row_count",
                                    F.col("column_count").cast("int").alias("column_count"))


def profile_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    tables, _ = read_sources(spark, base)
    return duplicate_rows(tables)


def profile_nulls_job(spark: SparkSession, base: str) -> DataFrame:
    tables, _ = read_sources(spark, base)
    return null_profile(tables).drop("_rows")


def profile_distinct_job(spark: SparkSession, base: str) -> DataFrame:
    tables, _ = read_sources(spark, base)
    return distinct_profile(tables)


def approx_distinct_profile_job(spark: SparkSession, base: str) -> DataFrame:
    tables, _ = read_sources(spark, base)
    return approx_distinct_profile(tables)


def high_null_columns_job(spark: SparkSession, base: str) -> DataFrame:
    tables, _ = read_sources(spark, base)
    return high_null_columns(null_profile(tables))


def write_profile_report(spark: SparkSession, prof: DataFrame, errors: dict[str, str], target: str) -> None:
    """One JSON document per table (its columns nested), plus one per unreadable table."""
    docs = (prof.groupBy("table_name")
            .agg(F.first("row_count").alias("row_count"), F.first("column_count").alias("column_count"),
                 F.first("duplicate_rows").alias("duplicate_rows"),
                 F.sort_array(F.collect_list(F.struct("column_name", "null_count", "null_pct",
                                                      "distinct_count"))).alias("columns"))
            .withColumn("error", F.lit(None).cast("string")))
    if errors:
        err = spark.createDataFrame(list(errors.items()), "table_name string, error string")
        docs = docs.unionByName(err, allowMissingColumns=True)
    docs.write.mode("overwrite").json(target)


def profile_each(tables: dict[str, DataFrame], concurrency: int = 4) -> tuple[DataFrame | None, dict[str, str]]:
    """Full profile of the tables that can be read to their end, and an error text for each other.

    Every table is a job of its own, so a damaged page in one doesn't stop the rest.
    """
    def run(item):
        name, df = item
        try:
            return name, reuse(profile({name: df})), None
        except Exception as exc:
            return name, None, str(exc).splitlines()[0][:500]

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = list(pool.map(run, tables.items()))
    profiles = [df for _, df, _ in results if df is not None]
    return union_all(profiles) if profiles else None, {name: error for name, _, error in results if error}


def profile_sources_job(spark: SparkSession, base: str) -> DataFrame:
    tables, errors = read_sources(spark, base)
    prof, damaged = profile_each(tables)
    if prof is None:
        raise RuntimeError(f"no source table can be read: {errors | damaged}")
    write_profile_report(spark, prof, errors | damaged, work_dir(spark, "profile"))
    return prof


PROFILE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, "
    f"(SELECT CAST(COUNT(*) AS INTEGER) FROM information_schema.columns "
    f"WHERE table_name = '{t}') AS column_count FROM {t}"
    for t in SOURCE_TABLES)

PROFILE_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) - "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in SOURCE_TABLES)
