"""Score texts with a backoff n-gram model by traversing its automaton shard by shard.

A token's state depends only on the immediately preceding words, so each token is routed to the
shard holding its state, in the same shuffle as the model's counts, and failure arcs are followed
locally. Only one partial sum per text and shard is returned. Sharding does not affect the scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm import parcels
from wattledger.llm.backoff_automaton import BackoffAutomaton, RootState
from wattledger.llm.batches import ColumnBatch, map_batches, offsets, split_batch
from wattledger.llm.columns import null_to_empty
from wattledger.llm.key_lookup import get_shard_ids
from wattledger.llm.ngram_model import BATCH_BYTES, ShardLayout, NgramModel
from wattledger.llm.ngrams import NULL_SYMBOL, RARE_SYMBOL_BASE, tally, encode_texts
from wattledger.runtime.scratch import materialize

MAX_IN_MEMORY_ARCS = 1_000_000

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_MESSAGE_SORT_KEYS = ("shard", "part", "kind")
_WINDOWS_PER_BATCH = 500_000
_RESPONSES_PER_BATCH = 500
# Partial sums are shuffled as fixed-point values: more compact than doubles, and order-independent.
_FIXED_POINT_UNIT = 2.0**-36


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    max_in_memory_arcs: int = MAX_IN_MEMORY_ARCS,
    trained_on: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per document.

    `score` is the log10 probability of the text's tokens, including the end token, and
    `base_score` is the unigram-only equivalent. `n_known` counts tokens seen in training. A null or
    empty text consists of just the end token. Rows are scored independently, regardless of ID.

    A model guaranteed to have at most `max_in_memory_arcs` arcs is broadcast instead of shuffled.
    Pass `trained_on` if the training set is exactly `docs.where(trained_on)`, so that its n-grams
    are shuffled only once for both counting and scoring. Neither option affects the scores.
    """
    use_broadcast = model.train_tokens * model.order <= max_in_memory_arcs
    should_recount = trained_on is not None and not use_broadcast and model.order > 1
    scorer = _Scorer(
        model.order,
        model.min_count,
        model.discount,
        model.alphabet,
        model.layout,
        should_recount,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
        F.monotonically_increasing_id().alias("row"),
        (trained_on.eqNullSafe(True) if should_recount else F.lit(False)).alias(
            "is_counted"
        ),
    )
    counts = (
        model.word_counts
        if should_recount
        else model.word_counts.union(model.ngram_counts)
    )
    scores = (_score_with_broadcast if use_broadcast else _score_with_shuffle)(
        texts, counts, scorer
    )
    return materialize(
        scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


def _score_with_shuffle(
    texts: DataFrame, counts: DataFrame, scorer: _Scorer
) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return map(parcels.as_columns, scorer.ask(batches))

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        responses = scorer.answer(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        )
        while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield parcels.as_columns(chunk)

    messages = counts.union(map_batches(texts, emit_requests, parcels.MESSAGE_SCHEMA))
    partitioned = messages.repartitionById(scorer.layout.shards, "shard")
    responses = map_batches(
        partitioned.sortWithinPartitions(*_MESSAGE_SORT_KEYS),
        serve_requests,
        parcels.MESSAGE_SCHEMA,
    )
    by_requester = responses.groupBy("asker")
    return by_requester.applyInArrow(
        lambda rows: scorer.add_up(rows.to_pylist()), _SCORES_SCHEMA
    )


def _score_with_broadcast(
    texts: DataFrame, counts: DataFrame, scorer: _Scorer
) -> DataFrame:
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        counts.toArrow().to_pylist()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for requests in scorer.ask(batches):
            sorted_messages = sorted(
                broadcast_counts.value + requests, key=itemgetter(*_MESSAGE_SORT_KEYS)
            )
            yield scorer.add_up(list(scorer.answer(sorted_messages))).to_pydict()

    return map_batches(texts, score_batches, _SCORES_SCHEMA)


@dataclass(frozen=True)
class _Scorer:
    """The request, response and aggregation stages of scoring, with the model state tasks need.

    Each request is a matrix column: an n-gram window followed by a tag equal to twice its text's
    index in the chunk. When `recounts` is set, the tag's low bit marks training texts.
    """

    order: int
    min_count: int
    discount: float
    alphabet: Broadcast[pa.Array]
    layout: ShardLayout
    recounts: bool

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        """Yield the messages for each chunk of texts, using its first `row` as the requester ID."""
        for batch in batches:
            for chunk in split_batch(
                batch, pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                yield list(self._questions(chunk))

    def answer(self, sorted_messages: Iterable[dict]) -> Iterator[dict]:
        """Build the automaton states for one `part` at a time and serve that part's requests."""
        unigrams = self.layout.unigrams.value
        empty_counts = np.zeros((self.order + 1, 0), np.int64)
        for _, shard_messages in groupby(sorted_messages, itemgetter("shard")):
            shared_automaton = root = RootState(
                unigrams, empty_counts[0], empty_counts[-1]
            )
            for part_id, part_messages in groupby(shard_messages, itemgetter("part")):
                ngram_counts, requests = empty_counts, []
                for kind, rows in groupby(part_messages, itemgetter("kind")):
                    if kind == parcels.WORD_COUNTS:
                        word_counts = np.hstack(
                            [parcels.deserialize_matrix(row["parcel"]) for row in rows]
                        )
                        shared_automaton = root = RootState(unigrams, *word_counts)
                    elif kind == parcels.NGRAM_COUNTS:
                        ngram_counts = _merge_counts(
                            ngram_counts,
                            (batch for _, _, batch in _deserialize_in_batches(rows)),
                        )
                    elif kind == parcels.TEXTS:
                        yield from rows
                    else:
                        requests = list(rows) if self.recounts else rows
                        break
                if self.recounts:
                    ngram_counts = _merge_counts(
                        ngram_counts,
                        (
                            _extract_training_counts(batch)
                            for *_, batch in _deserialize_in_batches(requests)
                        ),
                    )
                if part_id == 0:
                    shared_automaton = self._extended(
                        root, ngram_counts, min(self.order, 2)
                    )
                automaton = self._extended(shared_automaton, ngram_counts, self.order)
                for requester_ids, bounds, request_batch in _deserialize_in_batches(
                    requests
                ):
                    yield from _build_responses(
                        automaton, root, requester_ids, bounds, request_batch
                    )

    def add_up(self, rows: list[dict]) -> pa.Table:
        """Aggregate all responses for one chunk of texts into per-document scores."""
        [doc_stats] = (
            parcels.deserialize_matrix(row["parcel"])
            for row in rows
            if row["kind"] == parcels.TEXTS
        )
        doc_ids, is_null_id, n_tokens, n_known, base_scores = doc_stats
        context_deltas, rare_word_deltas = np.zeros((2, len(doc_ids)), np.int64)
        log_probs = self.layout.unigrams.value.log_probs
        for _, _, responses in _deserialize_in_batches(
            row for row in rows if row["kind"] == parcels.QUESTIONS
        ):
            text_indices, deltas, counts = responses
            np.add.at(context_deltas, text_indices, deltas)
            np.add.at(
                rare_word_deltas,
                text_indices,
                _to_fixed_point(log_probs(counts) - log_probs(0)),
            )
            n_known += np.bincount(text_indices[counts > 0], minlength=len(doc_ids))
        base_scores = base_scores.view(float) + rare_word_deltas * _FIXED_POINT_UNIT
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
                "n_tokens": n_tokens,
                "n_known": n_known,
                "base_score": base_scores,
                "score": base_scores + context_deltas * _FIXED_POINT_UNIT,
            }
        )

    def _questions(self, chunk: pa.RecordBatch) -> Iterator[dict]:
        """Yield document stats from the broadcast vocabulary, then rare-word and n-gram requests."""
        encoded = encode_texts(chunk["text"], self.alphabet.value)
        requester_id = chunk["row"][0].as_py()
        unigrams = self.layout.unigrams.value
        shards = self.layout.shards
        is_rare = encoded.symbols >= RARE_SYMBOL_BASE
        n_tokens = np.diff(encoded.bounds)
        counts = unigrams.counts[np.where(is_rare, NULL_SYMBOL, encoded.symbols)]
        doc_stats = [
            chunk["doc_id"].fill_null(0).to_numpy(),
            chunk["doc_id"].is_null().to_numpy(zero_copy_only=False),
            n_tokens,
            np.diff(offsets(counts > 0)[encoded.bounds]),
            np.add.reduceat(unigrams.log_probs(counts), encoded.bounds[:-1]).view(
                np.int64
            ),
        ]
        yield parcels.make_message_row(
            requester_id % shards, 0, parcels.TEXTS, requester_id, np.vstack(doc_stats)
        )

        is_counted = chunk["is_counted"].to_numpy(zero_copy_only=False)
        text_tags = np.repeat(2 * np.arange(chunk.num_rows) + is_counted, n_tokens)
        requests = np.vstack([encoded.windows(max(self.order, 2)), text_tags])
        rare_words = requests.compress(is_rare, 1)
        rare_words[1:-1] = NULL_SYMBOL
        yield from parcels.partition_into_messages(
            rare_words,
            get_shard_ids(rare_words[0], shards),
            0,
            parcels.QUESTIONS,
            requester_id,
        )
        if self.order > 1:
            yield from self.layout.send(requests, parcels.QUESTIONS, requester_id)
            bigrams = self.layout.shared_bigrams(_extract_training_counts(requests))
            yield from self.layout.send(bigrams, parcels.NGRAM_COUNTS)

    def _extended(
        self,
        automaton: BackoffAutomaton | RootState,
        ngram_counts: np.ndarray,
        order: int,
    ) -> BackoffAutomaton | RootState:
        while automaton.order < order:
            automaton = BackoffAutomaton(
                automaton, ngram_counts, self.min_count, self.discount
            )
        return automaton


def _deserialize_in_batches(
    rows: Iterable[dict],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield (requester IDs, payload offsets, concatenated payloads) for each batch of messages."""
    requester_ids, matrices, size = [], [], 0
    for row in chain(rows, [None]):
        if row:
            requester_ids.append(row["asker"])
            matrices.append(parcels.deserialize_matrix(row["parcel"]))
            size += matrices[-1].shape[1]
        if matrices and (not row or size >= _WINDOWS_PER_BATCH):
            yield requester_ids, offsets(
                [matrix.shape[1] for matrix in matrices]
            ), np.hstack(matrices)
            requester_ids, matrices, size = [], [], 0


def _extract_training_counts(requests: np.ndarray) -> np.ndarray:
    """Return the requested n-gram windows that come from training texts, each with a count of 1."""
    ngram_counts = requests.compress(
        (requests[-1] & 1 == 1) & (requests[1] != NULL_SYMBOL), 1
    )
    ngram_counts[-1] = 1
    return ngram_counts


def _merge_counts(
    ngram_counts: np.ndarray, count_batches: Iterable[np.ndarray]
) -> np.ndarray:
    for batch in count_batches:
        ngram_counts = np.hstack([ngram_counts, batch])
        ngram_counts = tally(ngram_counts[:-1], ngram_counts[-1])
    return ngram_counts


def _build_responses(
    automaton: BackoffAutomaton | RootState,
    root: RootState,
    requester_ids: list[int],
    bounds: np.ndarray,
    requests: np.ndarray,
) -> Iterator[dict]:
    """Yield counts for rare-word requests, or each text's delta from its unigram score otherwise."""
    context_deltas = automaton.traverse(requests) - root.traverse(requests)
    for requester_id, span in zip(
        requester_ids, map(slice, bounds, bounds[1:]), strict=True
    ):
        text_indices = requests[-1, span] // 2
        if requests[1, span.start] == NULL_SYMBOL:
            response = [
                text_indices,
                np.zeros_like(text_indices),
                root.counts(requests[0, span]),
            ]
        else:
            sums = _to_fixed_point(np.bincount(text_indices, context_deltas[span]))
            text_indices = np.flatnonzero(sums)
            response = [text_indices, sums[text_indices], np.zeros_like(text_indices)]
        yield parcels.make_message_row(
            0, 0, parcels.QUESTIONS, requester_id, np.vstack(response)
        )


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _FIXED_POINT_UNIT).astype(np.int64)
