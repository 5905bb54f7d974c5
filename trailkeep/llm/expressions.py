"""Shared column expression helpers for the operators."""

import sys
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def negated_char_class(excluded: str) -> str:
    """Build a regex character class that matches any character not in ``excluded``.

    Intended for patterns that scan entire texts. The class lists explicit ranges, starting with
    the one containing the Latin letters. The JVM matches these many times faster than a negated
    class with characters beyond Latin-1.
    """
    bounds = pairwise([-1, *sorted(map(ord, excluded)), sys.maxunicode + 1])
    spans = [span for low, high in bounds if (span := range(low + 1, high))]
    spans.sort(key=lambda span: ord("e") not in span)
    return (
        "[" + "".join(rf"\x{{{span[0]:X}}}-\x{{{span[-1]:X}}}" for span in spans) + "]"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every array element, which makes
    processing long texts quadratic. Binding it to a lambda argument reduces each use to a lookup.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the given zero-based positions from a non-empty array."""

    def select_remaining(array: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(array) - 1), positions)
        return F.transform(remaining, lambda position: array[position])

    return let(items, select_remaining)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix a temporary column name with underscores until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any columns with the same names."""
    name = unique_column_name(df, "_result")
    staged_df = df.withColumn(name, struct_col)
    fields = staged_df.schema[name].dataType.names
    return staged_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )
