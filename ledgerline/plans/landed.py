"""A typed warehouse table from every landed data file, whatever its columns.

All files are read once into records of text cells. Column types are inferred from each file's first records,
classification tells which entity a file holds, and both make the table specs that the warehouse build writes:
dimensions first, one table per file. Files with the same columns and types are written by one job. Cells that don't fit their column's type stay in a side table.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast
from ledgerline.functions.text import as_null_token, decimal_or_null, integer_or_null, without_thousands
from ledgerline.operators import catalog, classify
from ledgerline.session import move_new, reuse, ship_package, work_dir
from ledgerline.sources import landing
from ledgerline.sources.csv_pieces import BATCH_RECORDS
from ledgerline.sources.tables import SOURCE_TABLES, read_table

# Columns of all files whose types may be broadcast, some hundred bytes each.
MOST_COLUMNS = 200_000
# Layouts written at the same time.
WRITERS = 4
COLUMN_TYPES = {"INTEGER": "bigint", "FLOAT": "double", "DATE": "date", "STRING": "string"}


# ------------------------------------------------------------------------- records of any file

class _Number(str):
    """A number as it is written in the file."""


def _text(value) -> str:
    """JSON text of a value whose numbers keep their digits."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, list):
        return f"[{', '.join(map(_text, value))}]"
    if isinstance(value, dict):
        return f"{{{', '.join(f'{_text(k)}: {_text(v)}' for k, v in value.items())}}}"
    return json.dumps(value, ensure_ascii=False)


def flat_object(value: dict, above: str = "") -> dict[str, str | None]:
    """Fields of a JSON object as text; those of inner objects are named outer_inner, lists stay JSON."""
    out: dict[str, str | None] = {}
    for name, inner in value.items():
        name = f"{above}_{name}" if above else name
        if isinstance(inner, dict):
            out |= flat_object(inner, name)
        else:
            out[name] = inner if inner is None or isinstance(inner, str) else _text(inner)
    return out


def _rows(path: str, records: Iterable[dict[str, str | None]]) -> Iterator[pd.DataFrame]:
    """Records by name as rows with one header for the whole file, in the order that names first appear."""
    records = list(records)
    header = list(dict.fromkeys(name for record in records for name in record))
    numbered = enumerate(records, start=1)
    while part := list(islice(numbered, BATCH_RECORDS)):
        yield pd.DataFrame({"path": path, "record_no": [n for n, _ in part], "header": [header] * len(part),
                            "fields": [[r.get(name) for name in header] for _, r in part]})


def _json_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, objects in zip(batch["path"], batch["objects"]):
            yield from _rows(path, (flat_object(json.loads(o, parse_int=_Number, parse_float=_Number)) for o in objects))


def _sheet_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, rows in landing.first_sheets(batch):
            columns: dict[str, int] = {}
            for column, name in (rows[0][1] if rows else {}).items():
                columns.setdefault(name.strip(), column)
            yield from _rows(path, ({name: cells.get(c) for name, c in columns.items()} for _, cells in rows[1:] if cells))


def landed_records(files: DataFrame) -> DataFrame:
    """(path, record_no, header, cells) of every CSV, JSON and workbook file.

    CSV cells lose the null tokens; other values stay as they are. Files that can't be read have no records.
    """
    ship_package(files.sparkSession)
    tokens = F.transform("header", lambda _, i: as_null_token(F.get("fields", i)))
    others = landing.spread(files.where(~F.lower("path").endswith(".csv")))
    csvs = landing.csv_records(files).select("path", "record_no", "header", tokens.alias("cells"))
    objects = landing.json_objects(others).where("objects is not null").select(
        "path", F.filter("objects", lambda o: F.ltrim(o).startswith("{")).alias("objects"))
    books = others.where(F.lower("path").endswith(".xlsx")).select("path", "content")
    rest = (objects.mapInPandas(_json_rows, landing.RECORD_SCHEMA)
            .unionByName(books.mapInPandas(_sheet_rows, landing.RECORD_SCHEMA)).withColumnRenamed("fields", "cells"))
    return csvs.unionByName(rest)


def named_cells(records: DataFrame) -> DataFrame:
    """One row per record and column (path, record_no, ordinal, column_name, value); of equal names the first counts."""
    cells = records.select("path", "record_no", "header", F.posexplode(F.arrays_zip("header", "cells")).alias("pos", "cell"))
    first = F.array_position("header", F.col("cell.header")) == F.col("pos") + 1
    return cells.where(first).select("path", "record_no", (F.col("pos") + 1).alias("ordinal"),
                                     F.col("cell.header").alias("column_name"), F.col("cell.cells").alias("value"))


# ------------------------------------------------------------------------------ typed tables

def typed(text: Column, column_type: str, date_format: str | None) -> Column:
    """A cell as a value of its column's type; null where it doesn't fit."""
    if column_type == "bigint":
        return integer_or_null(without_thousands(text))
    if column_type == "double":
        return decimal_or_null(without_thousands(text))
    return landing.parse_with(text, F.lit(date_format)) if column_type == "date" else text


def storage_names(names: list[str]) -> list[str]:
    """Column names that a table can have: not empty, and different also without regard to case."""
    found: list[str] = []
    taken: set[str] = set()
    for at, name in enumerate(names, start=1):
        base = new = name or f"column_{at}"
        copy = 2
        while new.lower() in taken:
            new, copy = f"{base}_{copy}", copy + 1
        taken.add(new.lower())
        found.append(new)
    return found


def write_layout(staged: DataFrame, columns: tuple, tables: dict[str, str], target: str) -> list[tuple[str, str | None]]:
    """Write the tables of files that share their columns, in one job.

    ``columns``: (ordinal, name, type, date format); ``tables``: the table of each file's key. Returns the error of
    every table, or None. If the job fails, each file is written on its own, so that the others still get their tables.
    """
    *names, key = storage_names([name for _, name, _, _ in columns] + ["file"])
    folder = f"{target}/_written/{uuid.uuid4().hex}"
    try:
        rows = staged.where(F.col("file").isin(list(tables))).select(
            *[typed(F.col("cells")[ordinal - 1], kind, date_format).alias(name)
              for name, (ordinal, _, kind, date_format) in zip(names, columns)], F.col("file").alias(key))
        rows.write.partitionBy(key).parquet(folder)
    except Exception as exc:
        if len(tables) == 1:
            return [(table, str(exc).splitlines()[0][:500]) for table in tables.values()]
        return [found for file, table in tables.items() for found in write_layout(staged, columns, {file: table}, target)]
    found = []
    for file, table in tables.items():
        try:
            move_new(staged.sparkSession, f"{folder}/{key}={file}", f"{target}/{table}")
            found.append((table, None))
        except Exception as exc:
            found.append((table, str(exc).splitlines()[0][:500]))
    return found


def table_names(spark: SparkSession, files: DataFrame, names: DataFrame, rows: DataFrame,
                others: dict[str, list[str]]) -> DataFrame:
    """(path, kind, table_name) of every file, null for small files of an unknown kind.

    ``names``: (path, column_name) and ``rows``: (path, n) of the files. ``others``: columns of further sources
    that share the warehouse, so that no two sources get the same table.
    """
    known = spark.createDataFrame([(t, c) for t, columns in others.items() for c in columns], "source string, column_name string")
    words = spark.createDataFrame([(t, w) for t in others for w in t.split("_")], "source string, token string")
    tokens = landing.filename_tokens(files).select(F.col("path").alias("source"), F.explode("tokens").alias("token"))
    classified = classify.classify(spark, names.select(F.col("path").alias("source"), "column_name").unionByName(known),
                                   tokens.unionByName(words))
    tables = classify.entity_to_table(classified).select(F.col("source").alias("path"), "kind", "table_name")
    inventory = landing.inventory(files)
    sizes = rows.join(inventory, "path").select("dataset", "view_name", F.col("n").alias("rows"))
    auto = catalog.plan_coverage(sizes, [], landing.prefix_words(inventory)).select("dataset", "view_name", "auto_name").distinct()
    return (inventory.select("path", "dataset", "view_name").join(tables, "path", "left").join(auto, ["dataset", "view_name"], "left")
            .select("path", F.coalesce("kind", F.lit("fact")).alias("kind"), F.coalesce("table_name", "auto_name").alias("table_name")))


def load_landed(spark: SparkSession, files: DataFrame, target: str, others: dict[str, list[str]] | None = None) -> DataFrame:
    """Write a typed table for every file and report each column.

    Under ``target``: one folder per table, ``rejected_cells`` (cells that don't fit their column's type) and
    ``load_status`` (the outcome of every file). Returns path, column_name, table_name, column_type, rows,
    filled, unparsed, total, first_date and last_date. Records of a file that are equal in all cells count once.
    Files are described on the driver by their columns only.
    """
    records = reuse(landed_records(files))
    cells = named_cells(records.where(F.col("record_no") <= landing.SAMPLE_RECORDS))
    kinds = F.create_map(*[F.lit(x) for pair in COLUMN_TYPES.items() for x in pair])
    types = reuse(landing.infer_types(cells).select("path", "column_name", "ordinal", "date_format",
                                                    kinds[F.col("inferred_type")].alias("column_type")))
    counts = reuse(records.groupBy("path").agg(F.count("*").alias("n")))
    tables = reuse(table_names(spark, files, types, counts, others or {}))

    columns: dict[tuple, list] = {}
    for c in types.join(tables.where("table_name is not null"), "path").orderBy("path", "ordinal").collect():
        columns.setdefault((c["path"], c["table_name"], c["kind"]), []).append(
            (c["ordinal"], c["column_name"], c["column_type"], c["date_format"]))
    # Files of two datasets can get one automatic name; their folders then tell them apart.
    names = Counter(name for _, name, _ in columns)
    layouts: dict[tuple, dict[str, str]] = {}
    loaded = []
    for (path, name, kind), c in columns.items():
        file = hashlib.sha1(path.encode()).hexdigest()
        name = name if names[name] == 1 else f"{name}_{file[:8]}"
        layouts.setdefault((kind, tuple(c)), {})[file] = name
        loaded.append((path, file, name, kind, list(layouts).index((kind, tuple(c)))))
    loaded = spark.createDataFrame(loaded, "path string, file string, table_name string, kind string, layout int")

    stage = work_dir(spark, "landed-records")
    (records.groupBy("path", "header", "cells").agg(F.min("record_no").alias("record_no")).withColumn("file", F.sha1("path"))
     .join(bounded_broadcast(loaded.select("file", "layout"), MOST_COLUMNS), "file", "left")
     .hint("rebalance", "layout", "file").write.partitionBy("layout").parquet(stage))
    staged = spark.read.parquet(stage)

    def write(numbered) -> list[tuple]:
        number, ((kind, c), files_of) = numbered
        return [(table, kind, error) for table, error in write_layout(staged.where(F.col("layout") == number), c, files_of, target)]

    results = []
    with ThreadPoolExecutor(WRITERS) as pool:
        for kind in ("dim", "fact"):  # facts come after the dimensions
            for found in pool.map(write, [(i, x) for i, x in enumerate(layouts.items()) if x[0][0] == kind]):
                results += found
    built = spark.createDataFrame(results, "table_name string, kind string, error string")
    stored = staged.groupBy("path").agg(F.count("*").alias("rows"))
    built = built.join(loaded.select("path", "table_name"), "table_name").join(stored, "path").select(
        "table_name", "kind", F.when(F.col("error").isNull(), "built").otherwise("failed").alias("status"),
        F.when(F.col("error").isNull(), F.col("rows")).alias("rows"), "error")
    status = landing.inventory(files).select("path", F.col("status").alias("reader")).join(
        loaded.select("path", "table_name"), "path", "left").join(built, "table_name", "left")
    status.join(counts, "path", "left").withColumn("note", F.when(F.col("reader") != "ok", "unsupported").when(
        F.col("n").isNull(), "no records, or not readable").when(F.col("table_name").isNull(), "unknown and small")
    ).write.parquet(f"{target}/load_status")

    value = F.col("value")
    number = (F.when(F.col("column_type") == "bigint", typed(value, "bigint", None).cast("double"))
              .when(F.col("column_type") == "double", typed(value, "double", None)))
    date = F.when(F.col("column_type") == "date", landing.parse_with(value, F.col("date_format")))
    fits = number.isNotNull() | date.isNotNull() | ((F.col("column_type") == "string") & value.isNotNull())
    cells = (named_cells(staged).drop("ordinal").join(bounded_broadcast(types.drop("ordinal"), MOST_COLUMNS), ["path", "column_name"])
             .select("*", number.alias("number"), date.alias("day"), fits.alias("fits")))
    cells.where("value is not null and not fits").select("path", "record_no", "column_name", "column_type", "value").write.parquet(
        f"{target}/rejected_cells")
    report = cells.groupBy("path", "column_name", "column_type").agg(
        F.count("*").alias("rows"), F.count_if("fits").alias("filled"), F.count_if(value.isNotNull() & ~F.col("fits")).alias("unparsed"),
        F.sum("number").alias("total"), F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    return report.join(tables.drop("kind"), "path", "left").select(
        "path", "column_name", "table_name", "column_type", "rows", "filled", "unparsed", "total", "first_date", "last_date")


# ------------------------------------------------------------------------------------- jobs

def landed_warehouse_job(spark: SparkSession, base: str) -> DataFrame:
    """Tables of all landed files, in one warehouse with those of the source tables."""
    sources = {t: read_table(spark, base, t).columns for t in SOURCE_TABLES}
    return load_landed(spark, landing.landing_files(spark, base), work_dir(spark, "landed"), sources)
