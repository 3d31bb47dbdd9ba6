"""Text rules: the null vocabulary, safe numeric tests and date keys.

Every CSV cell is read as text. These expressions decide what counts as a missing
value, an integer, a decimal number or a date, and they stay inside Spark's
generated code (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "no value". Matched against the whole cell, exactly as written
# (case and blanks matter): 'nil' and ' NA' are ordinary text.
NULL_TOKENS = [
    "NULL", "null", "Null", "NA", "N/A", "n/a", "NaN", "nan", "NAN",
    "None", "none", "NONE", "NIL", "Nil", "nill", "Nill", "NILL",
    "#N/A", "#NULL!", "#VALUE!", "-", "--", "---", "?",
    "undefined", "UNDEFINED", "missing", "MISSING", "n.a.", "N.A.",
]

# Date formats tried in this order when typing a text column; the first one that
# parses at least the threshold share of the sample wins. One-letter day and month
# fields accept one or two digits; month names are English abbreviations.
DATE_FORMATS = [
    ("yyyy-MM-dd", "yyyy-M-d"),
    ("MM/dd/yyyy", "M/d/yyyy"),
    ("dd/MM/yyyy", "d/M/yyyy"),
    ("MM-dd-yy", "M-d-yy"),
    ("dd-MM-yyyy", "d-M-yyyy"),
    ("yyyy/MM/dd", "yyyy/M/d"),
    ("MM/dd/yy", "M/d/yy"),
    ("dd/MM/yy", "d/M/yy"),
    ("yyyyMMdd", "yyyyMMdd"),
    ("dd-MMM-yyyy", "d-MMM-yyyy"),
    ("MMM dd, yyyy", "MMM d, yyyy"),
]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_null_token(c: Column, tokens: list[str] | None = None) -> Column:
    """Null when the cell is empty or one of the null tokens, else the cell unchanged."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return F.when(~c.isin(["", *tokens]), c)


def is_integer_text(c: Column) -> Column:
    """True when the trimmed text is an optional sign followed by digits."""
    return F.coalesce(F.trim(c).rlike(INTEGER_PATTERN), F.lit(False))


def is_decimal_text(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number (no thousands commas)."""
    return F.coalesce(F.trim(c).rlike(DECIMAL_PATTERN), F.lit(False))


def integer_or_null(c: Column) -> Column:
    return F.when(is_integer_text(c), F.trim(c).try_cast("bigint"))


def decimal_or_null(c: Column) -> Column:
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def without_thousands(c: Column) -> Column:
    """A number without its thousands commas, if all of them stand in their places; else the text as it is."""
    grouped = F.trim(c).rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$")
    return F.when(grouped, F.replace(c, F.lit(","), F.lit(""))).otherwise(c)


def parse_date(c: Column, fmt: str | Column) -> Column:
    """Date parsed with one format; null when the text does not parse fully."""
    f = fmt if isinstance(fmt, Column) else F.lit(fmt)
    return F.to_date(F.try_to_timestamp(c, f))


def date_key(d: Column) -> Column:
    """yyyymmdd of a date or timestamp as an integer."""
    d = F.to_date(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def norm_text(c: Column) -> Column:
    """Trimmed, lower-case text; used where case and blanks must not matter."""
    return F.lower(F.trim(c))
