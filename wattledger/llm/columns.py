"""Shared column expressions for tokenization, whitespace handling and packing rows into structs."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only ASCII whitespace separates words.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD = rf"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.size(words(text)).cast("long")


def remove_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    return F.regexp_replace(null_to_empty(text), f"[{WHITESPACE_CHARS}]+", "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` reuses it."""
    return F.transform(F.array(value), func)[0]


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct and add `extra_cols`, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Restore the original columns from the output of `pack_rows`."""
    return packed.select("row.*")
