"""Test language model scoring against a recursive backoff reference implementation."""

from collections import Counter
from dataclasses import replace
from functools import cache
from math import log10

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, tokenize_words
from wattledger.llm import ngram_model
from wattledger.llm.key_lookup import sum_key_weights
from wattledger.llm.lm_scoring import score_texts
from wattledger.llm.ngram_model import train_model

END, UNKNOWN = "<the end>", "<an unknown word>"

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"{random_text(n, 40, 5)} {random_text(n, 15, 150)}" for n in range(60)),
    "",
    "",
]
SCORING_ROWS = [
    *enumerate([*TRAINING_TEXTS, "never seen w1 W2", random_text(99, 30_000, 7)]),
    (None, ""),
    (0, None),
]


def tokenize(text):
    return [*tokenize_words(text, lower=True), END]


class ReferenceModel:
    """Pure-Python backoff n-gram model that computes each probability individually."""

    def __init__(self, texts, order, min_count):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.total = self.words.total() + 0.1 * (len(self.words) + 1)
        self.masses = Counter({UNKNOWN: 0.1})
        for word, count in self.words.items():
            self.masses[self.symbol(word)] += count + 0.1
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(order)
        )
        self.kept = {
            ngram for ngram, count in self.counts.items() if count >= min_count
        }
        self.probability = cache(self.probability)

    def symbol(self, word):
        return word if word in self.words else UNKNOWN

    def ngrams(self, text):
        symbols = (END, *map(self.symbol, tokenize(text)))
        return [
            symbols[max(end - self.order, 0) : end]
            for end in range(2, len(symbols) + 1)
        ]

    def probability(self, ngram):
        history = ngram[:-1]
        if not history:
            return self.masses[ngram[0]] / self.total
        if ngram in self.kept:
            return (self.counts[ngram] - 0.75) / self.counts[history]
        seen = self.kept & {(*history, symbol) for symbol in self.masses}
        leftover_mass, lower_order_mass = (
            1 - sum(self.probability(gram[start:]) for gram in seen) for start in (0, 1)
        )
        return leftover_mass / lower_order_mass * self.probability(ngram[1:])

    def row(self, text):
        tokens = tokenize(text)
        smoothed_counts = [self.words[token] + 0.1 for token in tokens]
        unigram_log_prob = sum(log10(count / self.total) for count in smoothed_counts)
        log_prob = sum(
            log10(self.probability(ngram) * count / self.masses[ngram[-1]])
            for ngram, count in zip(self.ngrams(text), smoothed_counts, strict=True)
        )
        num_in_vocab = sum(token in self.words for token in tokens)
        return (
            len(tokens),
            num_in_vocab,
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(tokens)),
        )


@pytest.mark.parametrize(
    ("order", "min_count", "alphabet_size", "resident_arcs"),
    [(3, 2, 60, [0, 40, 10**6]), (4, 1, 1000, [300]), (1, 1, 0, [0])],
)
def test_scores_are_independent_of_broadcast_limits(
    spark, order, min_count, alphabet_size, resident_arcs
):
    training_docs = documents(spark, enumerate(TRAINING_TEXTS))
    model = train_model(training_docs, order, min_count, alphabet_size=alphabet_size)
    broadcast_words = model.alphabet.value.to_pylist()
    reference = ReferenceModel(TRAINING_TEXTS, order, min_count)
    assert (
        len(broadcast_words) <= alphabet_size
        and model.train_tokens == reference.words.total()
    )
    for *history, _ in reference.ngrams(TRAINING_TEXTS[20])[::9]:
        assert sum(
            reference.probability((*history, s)) for s in reference.masses
        ) == pytest.approx(1)

    expected = [(doc_id, *reference.row(text)) for doc_id, text in SCORING_ROWS]
    for limit in resident_arcs:
        assert_same_rows(
            score_texts(documents(spark, SCORING_ROWS), model, limit), expected
        )


def test_empty_training_set_makes_all_tokens_unknown(spark):
    model = train_model(documents(spark, []), order=2)
    scores_df = score_texts(documents(spark, [(1, "two words")]), model)
    assert_same_rows(scores_df, [(1, 3, 0, 0.0, 0.0, 1.0)])
    assert score_texts(documents(spark, []), model).isEmpty()


def test_words_outside_broadcast_vocabulary_keep_distinct_ngrams(spark):
    training_texts = ["red fox", "blue jay"] * 6
    texts = ["red fox", "red jay", "never seen"]
    model = train_model(
        documents(spark, enumerate(training_texts)), min_count=5, alphabet_size=0
    )
    expected = [
        (n, *ReferenceModel(training_texts, 3, 5).row(text))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(score_texts(documents(spark, enumerate(texts)), model), expected)


def test_singleton_ngrams_are_not_pruned_by_default(spark):
    texts = ["red fox runs", "blue jay", "red jay"]
    docs = documents(spark, enumerate(texts))
    reference = ReferenceModel(texts, 3, 1)
    expected = [(n, *reference.row(text)) for n, text in enumerate(texts)]
    assert_same_rows(score_texts(docs, train_model(docs)), expected)


def test_ngram_keys_support_any_positive_order(spark):
    texts = [random_text(n, 30, 3) for n in range(4)]
    docs = documents(spark, enumerate(texts))
    reference = ReferenceModel(texts, 5, 2)
    expected = [(n, *reference.row(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        score_texts(docs, train_model(docs, order=5, min_count=2)), expected
    )
    with pytest.raises(ValueError, match="at least 1"):
        train_model(docs, order=0)


@pytest.mark.parametrize("order", [2, 4])
def test_partitioning_frequent_words_preserves_scores(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "PART_TOKENS", 50)
    model = train_model(
        documents(spark, enumerate(TRAINING_TEXTS)), order, alphabet_size=20
    )
    assert model.ngram_counts.filter("part > 1").isEmpty() == (order == 2)
    reference = ReferenceModel(TRAINING_TEXTS, order, 1)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in SCORING_ROWS]
    assert_same_rows(score_texts(documents(spark, SCORING_ROWS), model, 0), expected)


def test_training_texts_are_counted_and_scored_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "PART_TOKENS", 50)
    docs = documents(spark, SCORING_ROWS[:-1])
    is_training = docs["doc_id"] < len(TRAINING_TEXTS)
    model = train_model(docs.filter(is_training), alphabet_size=20)
    scores_df = score_texts(
        docs, replace(model, ngram_counts=None), 0, trained_on=is_training
    )
    reference = ReferenceModel(TRAINING_TEXTS, 3, 1)
    assert_same_rows(
        scores_df,
        [(doc_id, *reference.row(text)) for doc_id, text in SCORING_ROWS[:-1]],
    )


def test_serialized_counts_use_under_six_bytes_per_token(spark):
    model = train_model(
        documents(spark, [(n, random_text(n, 2000, 5000)) for n in range(50)])
    )
    [size_bytes] = model.ngram_counts.selectExpr("sum(length(parcel))").first()
    assert size_bytes < 6 * model.train_tokens


def test_sharded_lookup_matches_join_and_sum(spark):
    weights_df = spark.range(0, 9000, 3).selectExpr(
        "id * id * 10000000000 AS key", "id / 7 AS weight"
    )
    keys_expr = "transform(sequence(1, id % 5), n -> (id div 3 + n) * (id div 3 + n) * 10000000000)"
    keys_df = spark.range(30_000).selectExpr(
        "-id AS row", f"if(id % 5 > 0, {keys_expr}, array()) AS keys"
    )
    joined_df = (
        keys_df.selectExpr("row", "explode(keys) AS key")
        .join(weights_df, "key", "left")
        .fillna(0)
    )
    assert_same_rows(
        sum_key_weights(keys_df, weights_df, shards=5),
        joined_df.groupBy("row").sum("weight"),
    )
