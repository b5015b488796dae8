"""Running NumPy over texts inside tasks, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.columns import null_to_empty
from wattledger.runtime.shipping import ship_package

MEBIBYTE = 1 << 20

ColumnBatch = Mapping[str, object]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields its result as arrays or lists by column name."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # A worker outlives its task, and its allocators would hold on to their peak.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(run, struct)


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.Array, pa.Array], ColumnBatch],
    schema: str,
    batch_bytes: int = MEBIBYTE,
) -> DataFrame:
    """Call `work(doc_ids, texts)` on whole texts, about `batch_bytes` of them at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for part in split_batch(
                batch, pc.binary_length(batch["text"]).to_numpy(), batch_bytes
            ):
                yield work(part["doc_id"], part["text"])

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return map_batches(texts, run, schema)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose sizes add up to at most `limit` plus one row's."""
    run = offsets(sizes)[:-1] // limit
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    ):
        yield batch.slice(start, stop - start)


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of a row of pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The runs of `values` between successive `bounds`, as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """The words of several texts. Text `i` has `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space, with A to Z in lower case."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    encoded = pieces.values.filter(is_word).dictionary_encode()
    bounds = offsets(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)
