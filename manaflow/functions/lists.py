"""List handling: the feeds deliver some lists as Python-style text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_list_text(c: Column) -> Column:
    """Keyword text such as ``['Flying', 'Haste']`` to ``array<string>``.

    NULL or ``''`` gives an empty array. Text starting with ``[`` loses every
    bracket and single quote and the spaces around commas, then splits on
    commas; ``[]`` gives an empty array. Any other text is one element.
    """
    stripped = F.regexp_replace(F.regexp_replace(c, r"[\[\]']", ""), r"\s*,\s*", ",")
    empty = F.array().cast("array<string>")
    return (
        F.when(c.isNull() | (c == ""), empty)
        .when(c.startswith("["), F.when(stripped == "", empty).otherwise(F.split(stripped, ",")))
        .otherwise(F.array(c))
    )


def count_items(c: Column) -> Column:
    """Number of elements in a list column, 0 when NULL or empty."""
    return F.coalesce(F.array_size(c), F.lit(0)).cast("int")


def list_to_text(c: Column) -> Column:
    """JSON text of a list, for sinks that cannot hold arrays."""
    return F.to_json(c)


def as_string_list(c: Column, data_type: T.DataType) -> Column:
    """A keyword list as ``array<string>``, whether delivered as text or array."""
    if isinstance(data_type, T.ArrayType):
        return c.cast("array<string>")
    return parse_list_text(c)
