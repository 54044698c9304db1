"""Text cleaning expressions shared by every staging model.

All helpers take and return ``Column`` objects so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Statuses that survive normalisation; anything else becomes NULL.
KNOWN_STATUSES = ("LEGAL", "BANNED", "RESTRICTED")


def trim_text(c: Column) -> Column:
    """Strip leading and trailing spaces only (tabs and newlines are kept)."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trim spaces, then turn the empty string into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def normalize_code(c: Column) -> Column:
    """Trim, blank to NULL and upper-case: the form used for status codes."""
    return F.upper(blank_to_null(c))


def status_text(c: Column, data_type: T.DataType) -> Column:
    """Status text from a feed field that may be text or a boolean.

    Text statuses are trimmed and upper-cased (blank gives NULL). A boolean
    feed says only whether a card is allowed: true is ``LEGAL`` and false
    ``NOT_LEGAL``, so booleans are never silently read as "not legal".
    """
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("LEGAL")).when(~c, F.lit("NOT_LEGAL"))
    return normalize_code(c.cast("string"))


def normalize_status(c: Column) -> Column:
    """Keep ``LEGAL``, ``BANNED`` or ``RESTRICTED`` (upper-cased); else NULL."""
    up = F.upper(c)
    return F.when(up.isin(*KNOWN_STATUSES), up)


def search_key(c: Column) -> Column:
    """Lower-cased copy used for case-insensitive lookups."""
    return F.lower(c)


def name_key(c: Column) -> Column:
    """Join key for card names: spaces trimmed and lower-cased."""
    return F.lower(F.trim(c))


def has_payload(c: Column) -> Column:
    """True unless NULL, empty or the text ``'null'``."""
    return c.isNotNull() & ~c.isin("", "null")


def valid_token(c: Column, min_len: int = 3) -> Column:
    """Tokens of at least ``min_len`` characters after trimming spaces."""
    return F.length(F.trim(c)) >= min_len


def contains_ci(c: Column, term: str) -> Column:
    """Case-insensitive substring test; NULL text mentions nothing."""
    return F.coalesce(F.contains(F.lower(c), F.lower(F.lit(term))), F.lit(False))


def ntz_literal(value) -> Column:
    """A naive ``datetime`` as a ``timestamp_ntz`` literal, independent of any time zone.

    Passing a naive datetime through ``F.lit`` would convert it with the
    Python process's zone and back with the session's; going through its ISO
    text keeps the wall-clock value as is.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
