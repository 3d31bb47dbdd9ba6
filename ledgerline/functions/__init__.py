"""Column expressions shared by the jobs."""

from ledgerline.functions.text import (
    DATE_FORMATS,
    NULL_TOKENS,
    as_null_token,
    date_key,
    is_decimal_text,
    is_integer_text,
    norm_text,
)
