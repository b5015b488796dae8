"""Heuristic quality rules, applied as a cascade that stops at the first rejection.

Rules differ in cost by orders of magnitude. Each is profiled on a sample, and they are ordered by
rejections per second, so that most bad documents never reach the expensive ones. The order
affects only the cost and which rule is reported, not which documents are retained.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.columns import WHITESPACE_CHARS, WORD, let, null_to_empty, words
from wattledger.runtime.scratch import materialized

SAMPLE_ROWS = 1000

# Timing differences below this threshold are not measurable.
_TIMER_RESOLUTION_SECONDS = 0.001

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over the metrics from `compute_text_metrics`."""

    name: str
    rejects: Callable[[Metrics], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's run time on a sample and the IDs of the sample rows it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def max_percent_rule(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    """Build a rule that rejects documents where one metric exceeds `percent` percent of another."""
    return Rule(
        name, lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]
    )


TOO_SHORT = Rule("too_short", lambda metrics: metrics["n_words"] < 50)
REPEATED_PHRASES = max_percent_rule("repeated_phrases", "n_repeat_words", "n_words", 50)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    max_percent_rule("repeated_lines", "n_dup_lines", "n_lines", 40),
    max_percent_rule("many_symbols", "n_symbols", "n_words", 20),
    max_percent_rule("few_letters", "n_letterless_words", "n_words", 30),
    max_percent_rule("shouting", "n_capitals", "word_chars", 50),
    Rule("long_words", lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"]),
)


def compute_text_metrics(text: Column, tokens: Column) -> dict[str, Column]:
    """Return count metrics over the full text, each evaluated only if a rule or report needs it."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(
            rf"(?:^|[{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(tokens, 3),
    }
    return {name: value.cast("long") for name, value in counts.items()}


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleProfile]:
    """Profile each rule in isolation on a random sample of at most `sample_rows` full texts."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sampled_texts = docs.select("text").sample(fraction, seed=0).limit(sample_rows)
    with materialized(
        sampled_texts.withColumn("row", F.monotonically_increasing_id())
    ) as sample_df:

        def time_cascade(*cascade: Rule) -> tuple[float, frozenset[int]]:
            rejected_df = sample_df.filter(
                first_failed_rule(cascade).isNotNull()
            ).select("row")
            start_time = perf_counter()
            row_ids = frozenset(row_id for (row_id,) in rejected_df.collect())
            return perf_counter() - start_time, row_ids

        # Every run includes the cost of reading and tokenizing; the first also includes warm-up.
        overhead = min(time_cascade()[0], time_cascade()[0])
        runs = ((rule, *time_cascade(rule)) for rule in rules)
        return [
            RuleProfile(
                rule, max(seconds - overhead, _TIMER_RESOLUTION_SECONDS), rejected_ids
            )
            for rule, seconds, rejected_ids in runs
        ]


def order_by_rejections_per_second(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Greedily order rules by rejections per second among the rows not yet rejected.

    Ties, such as between rules that reject no additional rows, go to the cheaper rule.
    """
    remaining, rejected_ids, cascade = list(profiles), set(), []
    while remaining:
        best = max(
            remaining,
            key=lambda p: (len(p.rejected - rejected_ids) / p.seconds, -p.seconds),
        )
        remaining.remove(best)
        rejected_ids |= best.rejected
        cascade.append(best.rule)
    return cascade


def fit_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order the rules to minimize evaluation cost, based on a sample of `docs`."""
    return order_by_rejections_per_second(profile_rules(docs, rules, sample_rows))


def first_failed_rule(cascade: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects `text`, or null. Later rules are skipped."""
    text = null_to_empty("text")
    return let(
        words(text),
        lambda tokens: _evaluate_cascade(cascade, compute_text_metrics(text, tokens)),
    )


def drop_low_quality_documents(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, including duplicates. Requires no shuffle."""
    return docs.filter(first_failed_rule(cascade).isNull())


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[Rule], metric_names: Sequence[str] = ("n_words",)
) -> DataFrame:
    """Return `doc_id`, the metrics in `metric_names`, `rejected_by` and `kept` for each document.

    All metrics are 0 for null or empty text. Rows are evaluated independently, regardless of ID.
    """
    text = null_to_empty("text")

    def evaluate_document(tokens: Column) -> Column:
        metrics = compute_text_metrics(text, tokens)

        def with_rejection_reason(computed_metrics: Column) -> Column:
            merged_metrics = metrics | {
                name: computed_metrics[name] for name in metric_names
            }
            return computed_metrics.withField(
                "rejected_by", _evaluate_cascade(cascade, merged_metrics)
            )

        return let(
            F.struct(*(metrics[name].alias(name) for name in metric_names)),
            with_rejection_reason,
        )

    evaluated_df = docs.select(
        "doc_id", F.inline_outer(F.array(let(words(text), evaluate_document)))
    )
    return evaluated_df.withColumn("kept", F.isnull("rejected_by"))


def _evaluate_cascade(cascade: Sequence[Rule], metrics: Metrics) -> Column:
    failed_rule_names = (F.when(rule.rejects(metrics), rule.name) for rule in cascade)
    return F.coalesce(*failed_rule_names, F.lit(None).cast("string"))


def _count_words_in_repeated_ngrams(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Integers sort faster than strings, so each n-gram is first packed into a long: its hash in the
    high bits and its start index in the low bits. Only n-grams with duplicate hashes are then
    compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(ngram_size)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - ngram_size), pack_ngram
    )
    candidates = _filter_to_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_to_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    spans = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + (ngram_size - 1))
    )
    covered_count = F.size(F.array_distinct(F.flatten(spans)))
    return F.when(F.size(tokens) > ngram_size, covered_count).otherwise(0)


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Sorting the items must also sort them by key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(F.sort_array(items), filter_sorted)
