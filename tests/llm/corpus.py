"""Synthetic test documents: random text, edge cases and conflicting column names."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.runtime.frames import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "WORD",
    "two words",
    " Two\nwords ",
    "no\u00a0break\u2003here \x1c \x85",
    "ÄÖÜ İ ß 😀 \x00 �",
    "a a a a a a",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *"row digest claim winner place kept key hash copies passes threshold target budget".split(),
    *"size weight rank before range start host path rule payload head score value".split(),
    "component_id",
    "with.dot",
)


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words, deterministically for a given seed."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from `rows` with all conflicting columns appended."""
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *extra_cols)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows using `table`."""
    return table(spark, rows, "doc_id long, text string")


def whole(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the conflicting column values to each row to match the output of `table`."""
    return [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
