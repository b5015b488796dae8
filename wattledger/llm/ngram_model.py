"""Train a backoff n-gram language model on a full corpus.

Each text is tokenized into ASCII-lowercased words followed by one end token. The model has two
layers, both in log10 space:

- Unigrams have probability `(count + 0.1) / (N + 0.1 * (V + 1))`, for N tokens, V of them distinct.
- Higher-order n-grams seen at least `min_count` times use their discounted count divided by the
  context count. The remaining mass goes to the next lower order via the context's backoff weight.

Every training word gets its own symbol in the n-grams, regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import (
    MEBIBYTE,
    ColumnBatch,
    map_batches,
    map_texts,
    split_words,
)
from wattledger.llm.key_lookup import choose_shard_count, get_shard_ids
from wattledger.llm.ngrams import (
    NULL_SYMBOL,
    RARE_SYMBOL_BASE,
    Unigrams,
    rare_symbol,
    tally,
    encode_texts,
)
from wattledger.llm.parcels import (
    NGRAM_COUNTS,
    MESSAGE_SCHEMA,
    WORD_COUNTS,
    partition_into_messages,
    as_columns,
)
from wattledger.runtime.scratch import materialize

# The states of a word with more occurrences than this are built one sub-partition at a time.
PART_TOKENS = 250_000
BATCH_BYTES = 4 * MEBIBYTE

# Words never contain whitespace, so a newline is a safe sentinel for the end token.
_END_WORD = "\n"
_BATCHES_PER_CHUNK = 50


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning of model states, sharded by the last word of their context."""

    unigrams: Broadcast[Unigrams]
    shards: int
    part_tokens: int

    def parts(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's sub-partition within its shard. Part 0 also holds all bigrams."""
        if len(windows) < 3:
            return np.zeros(windows.shape[1], np.int64)
        counts = self.unigrams.value.counts[
            np.where(windows[1] < RARE_SYMBOL_BASE, windows[1], NULL_SYMBOL)
        ]
        n_parts = counts // self.part_tokens + 1
        is_split = (n_parts > 1) & (windows[2] != NULL_SYMBOL)
        return np.where(
            is_split, get_shard_ids(windows[2], n_parts).astype(np.int64) + 1, 0
        )

    def shared_bigrams(self, ngram_counts: np.ndarray) -> np.ndarray:
        """Return the bigram counts that part 0 needs from n-grams routed to other parts."""
        bigrams = ngram_counts.compress(self.parts(ngram_counts[:-1]) > 0, 1)
        bigrams[2:-1] = NULL_SYMBOL
        return tally(bigrams[:-1], bigrams[-1])

    def send(self, matrix: np.ndarray, kind: int, asker: int = 0) -> Iterator[dict]:
        """Partition windows, with a trailing row of values, into messages by shard and part."""
        shard_ids = get_shard_ids(matrix[1], self.shards)
        return partition_into_messages(
            matrix, shard_ids, self.parts(matrix[:-1]), kind, asker
        )


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model whose most frequent words (`alphabet`) are broadcast by descending count.

    Counts for all other words and all n-grams are held as messages, which each shard aggregates
    and smooths. These DataFrames are evaluated lazily; to score several times without rescanning
    the training texts, replace them with materialized copies.
    """

    order: int
    min_count: int
    discount: float
    train_tokens: int
    alphabet: Broadcast[pa.Array]
    layout: ShardLayout
    word_counts: DataFrame
    ngram_counts: DataFrame


def train_model(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    discount: float = 0.75,
    alphabet_size: int = 500_000,
) -> NgramModel:
    """Train a model on every token and n-gram in `docs`.

    All n-grams are kept by default; raise `min_count` to prune the model.

    At most `alphabet_size` of the most frequent words are broadcast, with each word using one
    extra slot per 32 bytes. This limit does not affect scores. A null or empty text contributes
    only the end token, and duplicate rows are counted each time. If `docs` is empty, every token
    is unknown and has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    if min_count < 1 or not 0 < discount < 1:
        raise ValueError(
            "min_count must be at least 1, and the discount between 0 and 1"
        )
    spark = docs.sparkSession
    words = materialize(_count_words(docs))
    cutoff = find_count_cutoff(
        words, alphabet_size, 1 + F.floor(F.octet_length("word") / 32)
    )
    is_end = F.col("word") == _END_WORD
    is_rare = (F.col("count") <= cutoff) & ~is_end
    totals = words.agg(
        F.sum("count"), F.sum(F.when(is_end, F.col("count"))), F.count("*")
    ).first()
    n_tokens, n_end_tokens, vocab_size = (total or 0 for total in totals)
    frequent_words = words.filter(~is_rare & ~is_end).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    alphabet = spark.sparkContext.broadcast(frequent_words["word"].combine_chunks())
    unigrams = Unigrams(
        np.append([0, n_end_tokens], frequent_words["count"].to_numpy()),
        n_tokens,
        vocab_size,
    )
    shards = choose_shard_count(spark, n_tokens * order)
    layout = ShardLayout(spark.sparkContext.broadcast(unigrams), shards, PART_TOKENS)

    rare_words = words.filter(is_rare).select(
        rare_symbol("word").alias("symbol"), "count"
    )
    word_counts = _emit_word_counts(rare_words, shards)
    if order > 1 and cutoff > 1:
        # Skip singletons: a shard defaults to 1 for any word that has an arc but no count.
        symbol_shards = _find_rare_symbol_shards(docs, alphabet, shards)
        repeated_words = symbol_shards.join(rare_words.filter("count > 1"), "symbol")
        word_counts = word_counts.union(_emit_word_counts(repeated_words, shards))
    ngram_counts = (
        _emit_ngram_counts(docs, alphabet, layout, order)
        if order > 1
        else word_counts.limit(0)
    )
    return NgramModel(
        order,
        min_count,
        discount,
        n_tokens,
        alphabet,
        layout,
        word_counts,
        ngram_counts,
    )


def find_count_cutoff(df: DataFrame, limit: int, row_cost: Column) -> int:
    """Find a `count` cutoff such that the total `row_cost` of rows above it is at most `limit`.

    Counts are grouped into log-scale buckets about 3% wide, so at most 1,400 rows are collected.
    """
    bucket = F.floor(32 * F.log1p("count"))
    histogram = df.groupBy(bucket).agg(
        F.max("count").alias("top"), F.sum(row_cost).alias("places")
    )
    total_cost = 0
    for max_count, bucket_cost in sorted(
        histogram.select("top", "places").collect(), reverse=True
    ):
        total_cost += bucket_cost
        if total_cost > limit:
            return max_count
    return 0


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch(_: pa.Array, texts: pa.Array) -> ColumnBatch:
        words = split_words(texts)
        return {
            "word": pa.concat_arrays(
                [words.distinct, pa.array([_END_WORD], words.distinct.type)]
            ),
            "count": np.append(np.bincount(words.codes), len(texts)),
        }

    partial_counts = map_texts(
        docs, count_batch, "word string, count long", BATCH_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _emit_ngram_counts(
    docs: DataFrame, alphabet: Broadcast[pa.Array], layout: ShardLayout, order: int
) -> DataFrame:
    """Emit per-batch counts of the highest-order n-grams, from which shards derive lower orders."""

    def build_messages(_: pa.Array, texts: pa.Array) -> ColumnBatch:
        ngram_counts = tally(encode_texts(texts, alphabet.value).windows(order))
        ngram_counts = np.hstack([ngram_counts, layout.shared_bigrams(ngram_counts)])
        return as_columns([*layout.send(ngram_counts, NGRAM_COUNTS)])

    return map_texts(docs, build_messages, MESSAGE_SCHEMA, BATCH_BYTES)


def _find_rare_symbol_shards(
    docs: DataFrame, alphabet: Broadcast[pa.Array], shards: int
) -> DataFrame:
    """Pair each `symbol` outside the alphabet with every `shard` that has an arc for it."""

    def find_shards(_: pa.Array, texts: pa.Array) -> ColumnBatch:
        windows = encode_texts(texts, alphabet.value).windows(2)
        symbols, prev_symbols = windows.compress(windows[0] >= RARE_SYMBOL_BASE, 1)
        symbols, shard_ids, _ = tally(
            np.vstack([symbols, get_shard_ids(prev_symbols, shards)])
        )
        return {"symbol": symbols, "shard": shard_ids}

    return map_texts(docs, find_shards, "symbol long, shard long", BATCH_BYTES)


def _emit_word_counts(words: DataFrame, shards: int) -> DataFrame:
    """Emit each `symbol` and `count`, routed by the `shard` column if present, else by symbol."""
    has_shard = "shard" in words.columns

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            rows = pa.Table.from_batches(chunk)
            matrix = np.vstack([rows["symbol"].to_numpy(), rows["count"].to_numpy()])
            shard_ids = (
                rows["shard"].to_numpy()
                if has_shard
                else get_shard_ids(matrix[0], shards)
            )
            yield as_columns(
                [*partition_into_messages(matrix, shard_ids, 0, WORD_COUNTS)]
            )

    return map_batches(words, build_messages, MESSAGE_SCHEMA)
