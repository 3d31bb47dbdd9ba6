"""A landing folder of business files, read as Spark jobs.

The folder arrives as a table with one row per file (path, modification_time,
length, content), as Spark's ``binaryFile`` source gives it. Everything that can
be said about a file from its name or bytes (reader, view name, encoding, BOM) is
a column expression. Decoding runs in the JVM. Splitting CSV text into records
honours quotes that span lines; it runs in ``mapInPandas`` steps with Python's
``csv`` module, one file per call or, for large files, one piece per call, and
everything after it (null vocabulary, typing, profiling, shifts) is plain
DataFrame code on the records. JSON files are parsed by ``from_json`` and
XLSX workbooks by a ``mapInPandas`` step reading the sheet XML.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.frames import bounded_broadcast
from ledgerline.functions.text import (
    DATE_FORMATS,
    as_null_token,
    decimal_or_null,
    integer_or_null,
    is_decimal_text,
    is_integer_text,
    parse_date,
)
from ledgerline.session import reuse, ship_package
from ledgerline.sources.csv_pieces import RECORD_SCHEMA, record_frames, records_by_piece, split_records
from ledgerline.sources.tables import read_table

# Readers by lower-case file extension; other extensions are reported unsupported.
READERS = {"csv": "csv", "xlsx": "xlsx", "xls": "xlsx", "json": "json"}

# The 32 code points 0x80-0x9F of ISO-8859-1 and the characters cp1252 gives those
# bytes; the five bytes cp1252 leaves undefined become U+FFFD.
_C1 = "".join(chr(b) for b in range(0x80, 0xA0))
_CP1252_C1 = bytes(range(0x80, 0xA0)).decode("cp1252", errors="replace")


# --------------------------------------------------------------------------- inventory

def file_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def dataset_of(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"/landing/(.+)/[^/]*$", 1)


def view_name(name: F.Column) -> F.Column:
    """File name without its last extension, every char outside [A-Za-z0-9_] -> '_'."""
    return F.regexp_replace(F.regexp_replace(name, r"\.[^.]*$", ""), r"[^a-zA-Z0-9_]", "_")


def extension(name: F.Column) -> F.Column:
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def reader_for(ext: F.Column) -> F.Column:
    expr = None
    for e, r in READERS.items():
        expr = F.when(ext == e, r) if expr is None else expr.when(ext == e, r)
    return expr


def inventory(files: DataFrame, *further: str) -> DataFrame:
    name = file_name(F.col("path"))
    ext = extension(name)
    fmt = reader_for(ext)
    return files.select(
        "path", dataset_of(F.col("path")).alias("dataset"), name.alias("file_name"),
        view_name(name).alias("view_name"), ext.alias("extension"), fmt.alias("format"),
        F.when(fmt.isNotNull(), "ok").otherwise("unsupported").alias("status"), *further)


# --------------------------------------------------------------------------- encodings

def _has_bom() -> F.Column:
    return F.hex(F.substring(F.col("content"), 1, 3)) == "EFBBBF"


def _body() -> F.Column:
    return F.when(_has_bom(), F.expr("substring(content, 4)")).otherwise(F.col("content"))


def _encoding() -> F.Column:
    body = _body()
    c1 = F.decode(body, "ISO-8859-1").rlike("[\\x{80}-\\x{9F}]")
    return F.when(F.is_valid_utf8(body.cast("string")), "utf-8").when(c1, "cp1252").otherwise("latin-1")


def encodings(files: DataFrame) -> DataFrame:
    """Encoding of every CSV file: utf-8 when valid, else cp1252 or latin-1."""
    csvs = files.where(F.lower("path").endswith(".csv"))
    return csvs.select("path", _has_bom().alias("has_bom"), _encoding().alias("encoding"))


def decoded_text(files: DataFrame) -> DataFrame:
    """(path, encoding, text) for CSV files, decoded by their encoding, BOM dropped.

    Everything is decided on the file's own row, so contents are never shuffled.
    """
    latin = F.decode(_body(), "ISO-8859-1")
    text = (F.when(F.col("encoding") == "utf-8", F.decode(_body(), "UTF-8"))
            .when(F.col("encoding") == "cp1252", F.translate(latin, _C1, _CP1252_C1))
            .otherwise(latin))
    return (files.where(F.lower("path").endswith(".csv")).withColumn("encoding", _encoding())
            .select("path", "encoding", text.alias("text")))


# --------------------------------------------------------------------------- CSV records

# Files of more bytes than this are parsed by several tasks.
LARGE_FILE = 64_000_000
# Bytes of files that one task reads, if it has several files.
TASK_BYTES = 8_000_000


def spread(files: DataFrame) -> DataFrame:
    """Files dealt over tasks by their sizes; a few small ones stay where they are.

    A table of files can lie in one row group, which a single task reads, and the memory of a step
    that works on whole files follows the bytes of its task.
    """
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = math.ceil(size / TASK_BYTES)
    return files.repartition(tasks, "path") if tasks > 1 else files


def _csv_files(files: DataFrame) -> DataFrame:
    return files.where(F.lower("path").endswith(".csv"))


def _is_large(large_file: int = LARGE_FILE) -> F.Column:
    return F.coalesce(F.col("length") > large_file, F.lit(False))


def _first_records(limit: int | None):
    """Data records of each file with the file's header, up to ``limit`` of them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch["path"], batch["text"]):
                records = split_records(text or "")
                header = [h.strip() for h in next(records, [])]
                yield from record_frames(path, header, enumerate(islice(records, limit), start=1))
    return run


def csv_records(files: DataFrame, keep: bool = False, limit: int | None = None,
                large_file: int = LARGE_FILE) -> DataFrame:
    """(path, record_no, header, fields): data records of every CSV file, numbered from 1.

    Files up to ``large_file`` bytes are read once, without a shuffle; larger ones are cut into
    pieces for several tasks. ``limit`` stops reading a file after that many records. ``keep``
    checkpoints the records when one job reads them several times.
    """
    ship_package(files.sparkSession)
    csvs, large = _csv_files(files), _is_large(large_file)
    if limit is None and not csvs.where(large).select("path").isEmpty():
        records = _whole_records(spread(csvs.where(~large))).unionByName(_piece_records(csvs.where(large)))
    else:
        records = _whole_records(spread(csvs), limit)
    return reuse(records) if keep else records


def _whole_records(files: DataFrame, limit: int | None = None) -> DataFrame:
    return decoded_text(files).select("path", "text").mapInPandas(_first_records(limit), RECORD_SCHEMA)


def _piece_records(files: DataFrame) -> DataFrame:
    return records_by_piece(decoded_text(files).select("path", "text"), _headers(files))


HEADER_SCHEMA = "path string, header array<string>"


def _first_record(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(path, next(split_records(text or ""), None)) for path, text in zip(batch["path"], batch["head"])]
        yield pd.DataFrame([(p, [h.strip() for h in r]) for p, r in found if r], columns=["path", "header"])


def csv_headers(files: DataFrame) -> DataFrame:
    """(path, header) of every CSV file.

    Only the first line crosses to Python, unless it is blank or ends inside quotes and so
    may not be the whole header.
    """
    ship_package(files.sparkSession)
    return _headers(spread(_csv_files(files)))


def _headers(files: DataFrame) -> DataFrame:
    line = F.substring_index("text", "\n", 1)
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    whole = (F.trim(F.replace(line, F.lit("\r"), F.lit(""))) != "") & (quotes % 2 == 0)
    head = decoded_text(files).select("path", F.when(whole, line).otherwise(F.col("text")).alias("head"))
    return head.mapInPandas(_first_record, HEADER_SCHEMA)


def data_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("record_no") > 0)


def cell(name: str) -> F.Column:
    """Text of the named column of a record (first header match), null tokens applied."""
    return as_null_token(F.get("fields", F.array_position("header", name).cast("int") - 1))


def csv_cells(records: DataFrame, *further: str) -> DataFrame:
    """One row per (file, data record, header column), with the columns ``further`` of the
    records; missing cells are null."""
    r = data_records(records)
    exploded = r.select("path", "record_no", "fields", *further,
                        F.posexplode("header").alias("pos", "column_name"))
    raw = F.try_element_at(F.col("fields"), (F.col("pos") + 1).cast("int"))
    return exploded.select("path", "record_no", (F.col("pos") + 1).cast("int").alias("ordinal"),
                           "column_name", as_null_token(raw).alias("value"), *further)


def bad_records(records: DataFrame) -> DataFrame:
    """Records with more or fewer fields than the header."""
    r = data_records(records)
    return (r.where(F.size("fields") != F.size("header"))
            .select("path", "record_no", F.size("header").alias("expected_fields"),
                    F.size("fields").alias("fields")))


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    return csv_cells(records.where(F.col("record_no") <= n))


# --------------------------------------------------------------------------- typing

SAMPLE_RECORDS = 500
TYPE_THRESHOLD = 0.80


def _date_test(value: F.Column, parse_fmt: str) -> F.Column:
    return F.try_to_timestamp(value, F.lit(parse_fmt)).isNotNull()


def infer_types(cells: DataFrame, sample: int = SAMPLE_RECORDS, threshold: float = TYPE_THRESHOLD) -> DataFrame:
    """Type and date format of every column from the first ``sample`` records of its file.

    One aggregate per (file, column) counts the cells passing each test; the first
    test reaching ``threshold`` of the sampled records wins.
    """
    s = cells.where(F.col("record_no") <= sample)
    v = F.col("value")
    aggs = [F.count_if(is_integer_text(v)).alias("n_int"),
            F.count_if(is_decimal_text(v)).alias("n_dec")]
    for i, (_, parse_fmt) in enumerate(DATE_FORMATS):
        aggs.append(F.count_if(F.coalesce(_date_test(v, parse_fmt), F.lit(False))).alias(f"n_d{i}"))
    per_col = s.groupBy("path", "column_name").agg(F.min("ordinal").alias("ordinal"), *aggs)
    n = s.groupBy("path").agg(F.countDistinct("record_no").alias("n"))
    j = per_col.join(n, "path")

    def passes(c: str) -> F.Column:
        return F.col(c) >= F.lit(threshold) * F.col("n")

    fmt = None
    for i, (name, _) in enumerate(DATE_FORMATS):
        fmt = F.when(passes(f"n_d{i}"), name) if fmt is None else fmt.when(passes(f"n_d{i}"), name)
    typ = (F.when(passes("n_int"), "INTEGER").when(passes("n_dec"), "FLOAT")
           .when(fmt.isNotNull(), "DATE").otherwise("STRING"))
    return j.select("path", "column_name", typ.alias("inferred_type"),
                    F.when(typ == "DATE", fmt).alias("date_format"), "ordinal")


def sample_values(cells: DataFrame, sample: int = SAMPLE_RECORDS, k: int = 3) -> DataFrame:
    """Up to k smallest distinct non-null values (code-point order) per column of the sample."""
    s = cells.where(F.col("record_no") <= sample)
    return s.groupBy("path", "column_name").agg(
        F.slice(F.array_sort(F.collect_set("value")), 1, k).alias("samples"))


# --------------------------------------------------------------------------- layout shift

SHIFT_MIN_RECORDS = 400
SHIFT_SLICE = 300
SHIFT_JUMP = 0.50
BISECT_STEPS = 8
BISECT_CHUNK = 100


def _file_sizes(records: DataFrame) -> DataFrame:
    return records.groupBy("path").agg(F.max("record_no").alias("n"))


def _in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records in the ranges (path, first, last, ...) of record numbers, with the ranges' columns.

    Matched by file and by hundreds of records, so that a large file spreads over many tasks.
    """
    def hundred(number: F.Column) -> F.Column:
        return F.floor(number / BISECT_CHUNK)

    wanted = ranges.withColumn("hundred", F.explode(F.sequence(hundred(F.col("first")), hundred(F.col("last")))))
    return (records.withColumn("hundred", hundred(F.col("record_no"))).join(wanted, ["path", "hundred"])
            .where(F.col("record_no").between(F.col("first"), F.col("last"))))


def layout_shift(records: DataFrame) -> DataFrame:
    """Columns whose null share differs by more than 0.5 between head, middle and tail.

    Records are counted first; only those of the three slices are taken apart into cells.
    """
    n, s = F.col("n"), F.least(F.lit(SHIFT_SLICE), F.floor(F.col("n") / 6))
    half = F.floor(n / 2)
    slices = [("h", F.lit(0), s), ("m", half, half + s), ("t", n - s, n)]
    ranges = _file_sizes(records).where(n >= SHIFT_MIN_RECORDS).select("path", F.inline(F.array(*[
        F.struct(F.lit(name).alias("slice"), (before + 1).cast("long").alias("first"), last.cast("long").alias("last"))
        for name, before, last in slices])))
    cells = csv_cells(_in_ranges(records, ranges), "slice")
    share = {name: F.avg(F.when(F.col("slice") == name, F.col("value").isNull().cast("int"))) for name, _, _ in slices}
    g = cells.groupBy("path", "column_name").agg(
        F.min("ordinal").alias("ordinal"), *[avg.alias(f"{name}s") for name, avg in share.items()])
    jump = F.greatest(F.abs(F.col("hs") - F.col("ms")), F.abs(F.col("hs") - F.col("ts")),
                      F.abs(F.col("ms") - F.col("ts")))
    return g.where(jump > SHIFT_JUMP).select(
        "path", "column_name", F.round(F.col("hs") * 100, 1).alias("head_null_pct"),
        F.round(F.col("ms") * 100, 1).alias("mid_null_pct"),
        F.round(F.col("ts") * 100, 1).alias("tail_null_pct"), "ordinal")


def _bisection_mids(n: F.Column, steps: int = BISECT_STEPS) -> F.Column:
    """Every midpoint an ``steps``-step bisection of [0, n) can visit (at most 2^steps - 1)."""
    level = F.array(F.struct(F.lit(0).cast("long").alias("lo"), n.cast("long").alias("hi")))
    mids = []
    for _ in range(steps):
        mids.append(F.transform(level, lambda x: F.floor((x["lo"] + x["hi"]) / 2)))
        level = F.flatten(F.transform(level, lambda x: F.array(
            F.struct(x["lo"].alias("lo"), F.floor((x["lo"] + x["hi"]) / 2).alias("hi")),
            F.struct(F.floor((x["lo"] + x["hi"]) / 2).alias("lo"), x["hi"].alias("hi")))))
    return F.array_distinct(F.flatten(F.array(*mids)))


def locate_shift(records: DataFrame, shifts: DataFrame) -> DataFrame:
    """Record index where each shifted file's layout changes, by an 8-step bisection.

    All candidate chunks are measured in one job, from their own records only; then the
    bisection walks the measured shares inside Spark.
    """
    first = shifts.groupBy("path").agg(F.min(F.struct("ordinal", "column_name")).alias("f")).select(
        "path", F.col("f.column_name").alias("column_name"))
    mids = first.join(_file_sizes(records), "path").select(
        "path", F.col("column_name").alias("shifted"), "n", F.explode(_bisection_mids(F.col("n"))).alias("mid"))
    # Record numbers count from 1, the bisection's indexes from 0.
    chunks = mids.select("path", "shifted", "mid", (F.col("mid") + 1).alias("first"),
                         (F.col("mid") + BISECT_CHUNK).alias("last"))
    cells = csv_cells(_in_ranges(records, chunks), "mid", "shifted").where("column_name = shifted")
    shares = cells.groupBy("path", "mid").agg(F.avg(F.col("value").isNull().cast("int")).alias("share"))
    per_mid = mids.join(shares, ["path", "mid"], "left").select(
        "path", "n", "mid", F.coalesce("share", F.lit(0.0)).alias("share"))
    per_file = per_mid.groupBy("path", "n").agg(
        F.map_from_entries(F.collect_list(F.struct("mid", "share"))).alias("m"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2)
        high = F.coalesce(F.element_at(F.col("m"), mid), F.lit(0.0)) > 0.5
        return F.when(high, F.struct(acc["lo"].alias("lo"), mid.alias("hi"))).otherwise(
            F.struct(mid.alias("lo"), acc["hi"].alias("hi")))

    start = F.struct(F.lit(0).cast("long").alias("lo"), F.col("n").cast("long").alias("hi"))
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(BISECT_STEPS)), start, step)
    return per_file.join(first, "path").select("path", "column_name",
                                               walk["lo"].cast("bigint").alias("shift_row"))


# --------------------------------------------------------------------------- sale reports

# Files whose names may be broadcast.
MOST_FILES = 100_000
SALE_MARKER = "Order Ref"
SALE_COLUMNS = ["Order Ref", "Order Date", "Status", "Channel", "SKU", "Style", "Category", "Size",
                "Qty", "Amount", "Currency", "Ship City", "Ship State", "Promo Codes"]


def sale_records(records: DataFrame) -> DataFrame:
    return data_records(records).where(F.array_contains("header", SALE_MARKER))


def parse_with(value: F.Column, fmt: F.Column) -> F.Column:
    out = None
    for name, parse_fmt in DATE_FORMATS:
        branch = parse_date(value, parse_fmt)
        out = F.when(fmt == name, branch) if out is None else out.when(fmt == name, branch)
    return out


def sale_lines_typed(records: DataFrame, types: DataFrame) -> DataFrame:
    fmt = bounded_broadcast(reuse(types.where(F.col("column_name") == "Order Date")
                                  .select("path", F.col("date_format").alias("fmt"))), MOST_FILES)
    r = sale_records(records).join(fmt, "path", "left")
    return r.select(
        "path", "record_no", cell("Order Ref").alias("order_ref"),
        parse_with(cell("Order Date"), F.col("fmt")).alias("order_date"),
        cell("Status").alias("status"), integer_or_null(cell("Qty")).alias("qty"),
        decimal_or_null(cell("Amount")).alias("amount"), cell("Ship City").alias("ship_city"))


def shifted_amounts(records: DataFrame, shift_rows: DataFrame) -> DataFrame:
    amount_shift = (shift_rows.where(F.col("column_name") == "Amount")
                    .select("path", "shift_row"))
    r = sale_records(records).join(amount_shift, "path", "left")
    late = F.col("shift_row").isNotNull() & ((F.col("record_no") - 1) >= F.col("shift_row"))
    text = F.when(late, cell("Currency")).otherwise(cell("Amount"))
    return r.select("path", "record_no", decimal_or_null(text).alias("amount"))


def union_sale_reports(records: DataFrame, inv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All sale reports stacked by trimmed header name, tagged with their source view.

    Returns (rows, widths) where widths lists each source's column count next to
    the union's.
    """
    names = bounded_broadcast(inv.select("path", "dataset", F.col("view_name").alias("source_system")), MOST_FILES)
    r = sale_records(records).join(names, "path", "left")
    out_cols = [c.lower().replace(" ", "_") for c in SALE_COLUMNS]
    rows = r.select("dataset", "source_system", "path", "record_no",
                    *[cell(c).alias(o) for c, o in zip(SALE_COLUMNS, out_cols)])
    widths = (sale_records(records).groupBy("path").agg(F.max(F.size("header")).alias("source_columns"))
              .join(names, "path", "left")
              .select("dataset", "source_system", "path", "source_columns",
                      F.lit(len(out_cols)).alias("union_columns")))
    return rows, widths


# --------------------------------------------------------------------------- JSON

RETURN_FIELDS = ("return_id bigint, order_ref string, sku string, qty bigint, "
                 "refund struct<amount: double, currency: string>, reasons array<string>, "
                 "returned_on string, note string")


def _ddl_struct(fields: str) -> str:
    parts = []
    depth = 0
    cur = ""
    for ch in fields:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    parts.append(cur.strip())
    return "struct<" + ", ".join(p.replace(" ", ": ", 1) for p in parts) + ">"


def json_objects(files: DataFrame) -> DataFrame:
    """(path, objects): the objects of every .json file as JSON text, null if it can't be read.

    A file holds one object a line, or else one array. Each file is decided on its own row by
    whether its lines are valid JSON, whatever types their fields have: no shuffle.
    """
    js = files.where(F.lower("path").endswith(".json"))
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = F.filter(F.split(F.col("text"), "\r?\n"), lambda l: F.trim(l) != "")
    as_array = F.when(F.try_parse_json("text").isNotNull(), F.from_json("text", "array<string>"))
    return (js.select("path", text.alias("text")).withColumn("lines", lines)
            .select("path", F.when((F.size("lines") > 0) & F.forall("lines", lambda l: F.ltrim(l).startswith("{")
                                                                    & F.try_parse_json(l).isNotNull()), F.col("lines"))
                    .otherwise(as_array).alias("objects")))


def json_records(files: DataFrame) -> DataFrame:
    """One row per object of every .json file; a field of another type than expected is null."""
    e = json_objects(files).select("path", F.posexplode("objects").alias("pos", "text"))
    e = e.where(F.ltrim("text").startswith("{")).withColumn("o", F.from_json("text", _ddl_struct(RETURN_FIELDS)))
    return e.select(
        "path", (F.col("pos") + 1).cast("bigint").alias("record_no"), F.col("o.return_id"),
        F.col("o.order_ref"), F.col("o.sku"), F.col("o.qty"),
        F.col("o.refund.amount").alias("refund_amount"), F.col("o.refund.currency").alias("refund_currency"),
        F.col("o.reasons"), F.col("o.returned_on"), F.col("o.note"))


# --------------------------------------------------------------------------- XLSX

XLSX_SCHEMA = "path string, row_no long, column_name string, value string"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _first_sheet_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) of the first sheet of a workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
    part = target.lstrip("/") if target.startswith("/") else "xl/" + target
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
    out = []
    root = ElementTree.fromstring(z.read(part))
    for i, row in enumerate(root.iter(f"{_MAIN}row"), start=1):
        rnum = int(row.get("r") or i)
        cells: dict[int, str] = {}
        for j, c in enumerate(row.findall(f"{_MAIN}c"), start=1):
            ref = c.get("r")
            col = _col_index(ref) if ref else j
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "s" and v is not None and v.text is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
            else:
                text = v.text if v is not None else None
            if text is not None and text != "":
                cells[col] = text
        out.append((rnum, cells))
    return out


def first_sheets(batch: pd.DataFrame) -> Iterator[tuple[str, list[tuple[int, dict[int, str]]]]]:
    """Path and first sheet of every workbook that can be read."""
    for path, content in zip(batch["path"], batch["content"]):
        try:
            yield path, _first_sheet_rows(bytes(content))
        except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, StopIteration, ValueError):
            continue


def _xlsx_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([(path, sum(1 for _, cells in rows[1:] if cells)) for path, rows in first_sheets(batch)],
                           columns=["path", "rows"])


def _xlsx_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, rows in first_sheets(batch):
            if not rows:
                continue
            header_row, header = rows[0]
            recs = [(path, rnum - 1, header.get(col), text)
                    for rnum, cells in rows[1:] for col, text in sorted(cells.items())]
            if recs:
                yield pd.DataFrame(recs, columns=["path", "row_no", "column_name", "value"])


def xlsx_cells(files: DataFrame) -> DataFrame:
    ship_package(files.sparkSession)
    x = files.where(F.lower("path").endswith(".xlsx")).select("path", "content")
    return x.mapInPandas(_xlsx_cells, XLSX_SCHEMA)


# --------------------------------------------------------------------------- counts, names

def _csv_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, text in zip(batch["path"], batch["text"]):
            records = split_records(text or "")
            if next(records, None):
                yield pd.DataFrame({"path": [path], "rows": [sum(1 for _ in records)]})


def source_row_counts(files: DataFrame) -> DataFrame:
    """Data rows of every readable file: CSV records, JSON objects, XLSX rows with cells."""
    ship_package(files.sparkSession)
    inv = inventory(files).where(F.col("status") == "ok")
    csvs = _csv_files(files)
    csv_n = decoded_text(spread(csvs.where(~_is_large()))).select("path", "text").mapInPandas(_csv_counts, "path string, rows long")
    big = csvs.where(_is_large())
    if not big.select("path").isEmpty():
        # Records are numbered 1..n per file; a file with a header only has 0 rows.
        per_file = _piece_records(big).groupBy("path").agg(F.max("record_no").alias("n"))
        csv_n = csv_n.unionByName(_headers(big).select("path").join(per_file, "path", "left").select(
            "path", F.coalesce("n", F.lit(0)).cast("long").alias("rows")))
    json_n = json_objects(files).where("objects is not null").select("path", F.size("objects").cast("long").alias("rows"))
    xlsx_n = (files.where(F.lower("path").endswith(".xlsx")).select("path", "content")
              .mapInPandas(_xlsx_counts, "path string, rows long"))
    counts = csv_n.unionByName(json_n).unionByName(xlsx_n)
    return inv.join(counts, "path").select("dataset", "view_name", "path", F.col("rows").cast("bigint"))


NOISE_WORDS = ["data", "dataset", "file", "table", "export", "import", "raw", "source",
               "backup", "report", "output", "extract"]


def name_words(name: F.Column) -> F.Column:
    """Lower-case words of a file name without its last extension, split on _ - and blanks."""
    stem = F.regexp_replace(F.lower(name), r"\.[^.]*$", "")
    return F.filter(F.split(stem, r"[_\-\s]+"), lambda w: w != "")


def prefix_words(inv: DataFrame) -> DataFrame:
    """Words present in every supported file name of a dataset, minus noise words."""
    ok = inv.where(F.col("status") == "ok")
    files = ok.groupBy("dataset").agg(F.countDistinct("path").alias("files"))
    words = ok.select("dataset", "path", F.explode(F.array_distinct(name_words(F.col("file_name")))).alias("word"))
    per = words.groupBy("dataset", "word").agg(F.countDistinct("path").alias("n"))
    return (per.join(files, "dataset").where(F.col("n") == F.col("files"))
            .where(~F.col("word").isin(NOISE_WORDS)).select("dataset", "word"))


def filename_tokens(files: DataFrame) -> DataFrame:
    name = F.lower(file_name(F.col("path")))
    stem = F.regexp_replace(name, r"\.(csv|xls|xlsx|json)$", "")
    tokens = F.filter(F.split(F.regexp_replace(stem, "[^a-z0-9]", " "), " "), lambda t: t != "")
    return files.select("path", tokens.alias("tokens"))


# --------------------------------------------------------------------------- jobs

def landing_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_files")


def landing_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    files = landing_files(spark, base)
    register_landing(spark, files)
    return inventory(files)


# Views put together at the same time.
REGISTRARS = 8


def register_landing(spark: SparkSession, files: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """Register every supported file as a temporary view named ``<dataset>__<view_name>``.

    Each view reads only its own file (the path filter sits below the reader), so
    registering is lazy and querying one view never parses the others. Unsupported
    files are reported by the inventory and skipped.
    """
    ship_package(files.sparkSession)
    found = inventory(files.withColumn("large", _is_large()), "large").where(F.col("status") == "ok")
    # What all views of a format share is put together once; a filter on the path reaches the reader through it.
    texts, objects = decoded_text(files).select("path", "text"), json_records(files)
    split = _first_records(None)

    def register(r) -> tuple[tuple[str, str], DataFrame]:
        own = F.col("path") == r["path"]
        if r["format"] == "csv":
            df = csv_cells(_piece_records(files.where(own)) if r["large"] else texts.where(own).mapInPandas(split, RECORD_SCHEMA))
        else:
            df = objects.where(own) if r["format"] == "json" else xlsx_cells(files.where(own))
        dataset = re.sub(r"\W", "_", r["dataset"] or "", flags=re.A)  # folder names may hold dashes and blanks
        df.createOrReplaceTempView(f"{dataset}__{r['view_name']}")
        return (r["dataset"], r["view_name"]), df

    with ThreadPoolExecutor(REGISTRARS) as pool:
        return dict(pool.map(register, found.select("path", "dataset", "view_name", "format", "large").collect()))


def file_encodings_job(spark: SparkSession, base: str) -> DataFrame:
    return encodings(landing_files(spark, base))


def csv_text_cells_job(spark: SparkSession, base: str) -> DataFrame:
    recs = csv_records(landing_files(spark, base), keep=True)
    bad_records(recs).createOrReplaceTempView("csv_bad_records")
    return csv_cells(recs)


def csv_bad_records_job(spark: SparkSession, base: str) -> DataFrame:
    return bad_records(csv_records(landing_files(spark, base)))


def json_records_job(spark: SparkSession, base: str) -> DataFrame:
    return json_records(landing_files(spark, base))


def xlsx_cells_job(spark: SparkSession, base: str) -> DataFrame:
    return xlsx_cells(landing_files(spark, base))


def source_row_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return source_row_counts(landing_files(spark, base))


def preview_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return preview(csv_records(landing_files(spark, base), limit=5), 5)


def infer_column_types_job(spark: SparkSession, base: str) -> DataFrame:
    return infer_types(csv_cells(csv_records(landing_files(spark, base), limit=SAMPLE_RECORDS))).drop("ordinal")


def sample_values_job(spark: SparkSession, base: str) -> DataFrame:
    return sample_values(csv_cells(csv_records(landing_files(spark, base), limit=SAMPLE_RECORDS)))


def layout_shift_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return layout_shift(csv_records(landing_files(spark, base), keep=True)).drop("ordinal")


def locate_shift_row_job(spark: SparkSession, base: str) -> DataFrame:
    recs = csv_records(landing_files(spark, base), keep=True)
    return locate_shift(recs, layout_shift(recs))


def sale_lines_typed_job(spark: SparkSession, base: str) -> DataFrame:
    recs = csv_records(landing_files(spark, base), keep=True)
    return sale_lines_typed(recs, infer_types(csv_cells(recs)))


def shifted_sale_amounts_job(spark: SparkSession, base: str) -> DataFrame:
    recs = csv_records(landing_files(spark, base), keep=True)
    return shifted_amounts(recs, locate_shift(recs, layout_shift(recs)))


def union_sale_reports_job(spark: SparkSession, base: str) -> DataFrame:
    files = landing_files(spark, base)
    rows, _ = union_sale_reports(csv_records(files), inventory(files))
    return rows


def dataset_prefix_words_job(spark: SparkSession, base: str) -> DataFrame:
    return prefix_words(inventory(landing_files(spark, base)))


def filename_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    return filename_tokens(landing_files(spark, base))


def sale_report_widths_job(spark: SparkSession, base: str) -> DataFrame:
    files = landing_files(spark, base)
    _, widths = union_sale_reports(csv_records(files), inventory(files))
    return widths
