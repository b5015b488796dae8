"""Encode documents to SentencePiece token IDs and decode them back, without a shuffle.

`model_path` points to a BPE model. It is read on the driver and defaults to `DEFAULT_MODEL` in the
`TOKENIZER_DIR` directory. Every row is validated against the sentencepiece library, and a mismatch
fails the job. Increase `check_every` to validate only every Nth row.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.batches import (
    MEBIBYTE,
    ColumnBatch,
    map_batches,
    map_texts,
    split_batch,
)
from wattledger.llm.piece_codec import PieceCodec

DEFAULT_MODEL = "piece_bpe_32k.model"
CHECK_EVERY = 1


def encode_documents(
    docs: DataFrame,
    model_path: str | Path | None = None,
    check_every: int = CHECK_EVERY,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids` (no BOS or EOS) and `n_tokens`.

    If `with_decoded` is set, also return the round-tripped text as `decoded`. A null or empty text
    has no tokens. Each row is encoded independently, regardless of its ID.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path, check_every)

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> ColumnBatch:
        ids = get_codec().encode(texts)
        columns = {"doc_id": doc_ids, "token_ids": ids, "n_tokens": ids.value_lengths()}
        return (
            columns | {"decoded": get_codec().decode(ids)} if with_decoded else columns
        )

    schema = "doc_id long, token_ids array<int>, n_tokens long"
    return map_texts(
        docs, encode_batch, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_documents(
    encoded: DataFrame,
    model_path: str | Path | None = None,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    Null lists are treated as empty and null IDs are skipped. An out-of-vocabulary ID fails the job.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_path, check_every)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, batch["ids"].value_lengths().to_numpy(), MEBIBYTE
            ):
                yield {
                    "doc_id": chunk["doc_id"],
                    "text": get_codec().decode(chunk["ids"]),
                }

    ids = (
        F.array_compact(F.coalesce("token_ids", F.array()))
        .cast("array<int>")
        .alias("ids")
    )
    rows = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_batches(rows, decode_batches, "doc_id long, text string")


def _broadcast_codec(
    spark: SparkSession, model_path: str | Path | None, check_every: int
) -> Callable[[], PieceCodec]:
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = spark.sparkContext.broadcast(path.read_bytes())
    return lambda: _get_cached_codec(model.value, check_every)


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes, check_every: int) -> PieceCodec:
    """Return the worker's cached codec, so its segment cache is reused across tasks."""
    return PieceCodec(model, check_every)
