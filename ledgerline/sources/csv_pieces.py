"""CSV text split into records, also when one file is too large for one task.

A quoted cell may hold line breaks, so a line alone doesn't tell whether it begins a record.
A large text is therefore cut at line ends into pieces, and every piece is scanned for both
states it can begin in: between records, or inside quotes. Put together in order, these
scans tell how each piece really begins and how many records stand before it. Pieces that
begin inside quotes are joined to the one before, and each group is parsed on its own.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = "path string, record_no long, header array<string>, fields array<string>"
BATCH_RECORDS = 5_000
PIECE_CHARS = 16_000_000
_LONE_CR = re.compile("\r(?!\n)")


def split_records(text: str) -> Iterator[list[str]]:
    """RFC 4180 records of a text, blank lines left out. CR LF or LF ends a record; a lone CR
    is part of its cell, which the csv module would take for a line end."""
    csv.field_size_limit(min(sys.maxsize, 2**31 - 1))
    if not _LONE_CR.search(text):
        yield from filter(None, csv.reader(io.StringIO(text, newline="")))
        return
    stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)
    for record in csv.reader(io.StringIO(_LONE_CR.sub(stand_in, text), newline="")):
        if record:
            yield [cell.replace(stand_in, "\r") for cell in record]


def record_frames(path: str, header: list[str], numbered: Iterator[tuple[int, list[str]]]) -> Iterator[pd.DataFrame]:
    """Numbered records of one file as frames of bounded size."""
    while part := list(islice(numbered, BATCH_RECORDS)):
        yield pd.DataFrame({"path": path, "record_no": [n for n, _ in part],
                            "header": [header] * len(part), "fields": [f for _, f in part]})


def _piece_end(text: str, start: int, piece_chars: int) -> int:
    """A line end after ``piece_chars`` characters, if possible one where no quote is open.

    Counting quotes only guesses that, as a cell may hold a single one. A wrong guess costs time, not records.
    """
    first = end = text.find("\n", start + piece_chars - 1) + 1 or len(text)
    is_open = text.count('"', start, end) % 2
    while is_open and end < len(text) and end - first < piece_chars:
        line = end
        end = text.find("\n", line) + 1 or len(text)
        is_open ^= text.count('"', line, end) % 2
    return first if is_open else end


def _cut(piece_chars: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch["path"], batch["text"]):
                start = part = 0
                while start < len(text):
                    end = _piece_end(text, start, piece_chars)
                    yield pd.DataFrame({"path": [path], "part": [part], "text": [text[start:end]]})
                    start, part = end, part + 1
    return run


def scan_piece(text: str, quoted: bool) -> tuple[bool, int]:
    """Whether a piece that begins inside quotes (``quoted``) or between records ends inside
    quotes, and how many records end in it."""
    if quoted and '"' not in text:
        return True, 0
    ended, last = 0, None
    # The added letter becomes a record of its own only where the piece ends between records.
    for ended, last in enumerate(split_records('"' * quoted + text + "x")):
        pass
    return last != ["x"], ended


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([(path, part, *scan_piece(text, False), *scan_piece(text, True))
                            for path, part, text in zip(batch["path"], batch["part"], batch["text"])],
                           columns=["path", "part", "open", "ended", "quoted_open", "quoted_ended"])


def _place(scans: pd.DataFrame) -> pd.DataFrame:
    """For each piece of a file, the piece whose group it belongs to and the records before that."""
    quoted, ended, lead, before, placed = False, 0, 0, 0, []
    for s in scans.sort_values("part").itertuples():
        if not quoted:
            lead, before = s.part, ended
        placed.append((s.path, s.part, lead, before))
        ended += s.quoted_ended if quoted else s.ended
        quoted = s.quoted_open if quoted else s.open
    return pd.DataFrame(placed, columns=["path", "part", "lead", "before"])


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, before, header, text in zip(batch["path"], batch["before"], batch["header"], batch["text"]):
            numbered = enumerate(split_records(text), start=before)
            if not before:
                next(numbered, None)  # the header
            yield from record_frames(path, list(header), numbered)


def records_by_piece(texts: DataFrame, headers: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Data records of large CSV texts, each text parsed by several tasks.

    ``texts``: path, text; ``headers``: path, header. A piece has at least ``piece_chars``
    characters and ends with a line. Only the scans, a few numbers a piece, are gathered by file.
    """
    pieces = texts.mapInPandas(_cut(piece_chars), "path string, part int, text string").repartition("path", "part")
    scans = pieces.mapInPandas(_scan, "path string, part int, open boolean, ended long, quoted_open boolean, "
                                      "quoted_ended long")
    places = scans.groupBy("path").applyInPandas(_place, "path string, part int, lead int, before long")
    groups = (pieces.join(places, ["path", "part"]).groupBy("path", "lead", "before")
              .agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
              .select("path", "lead", "before", F.array_join("parts.text", "").alias("text")))
    # Headers meet the short list of groups first, so that no file's text is gathered by its path.
    leads = places.where("part = lead").select("path", "lead").join(headers, "path")
    # The groups hold the texts; a broadcast of them would leave all parsing to the tasks of the short list.
    return (groups.join(F.broadcast(leads), ["path", "lead"]).select("path", "before", "header", "text")
            .mapInPandas(_parse, RECORD_SCHEMA))
