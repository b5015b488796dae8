"""Test text metrics against a pure-Python reference, and the ordering of the rule cascade."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    whole,
    tokenize_words,
)
from tests.rows import collect_as_dict
from wattledger.llm import quality_rules
from wattledger.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    Rule,
    RuleProfile,
    evaluate_quality,
)

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A valid text, and variants that each deliberately violate a rule.
VALID_TEXT = random_text(0, 50).replace("w", "wordlike")
INVALID_TEXT_BY_RULE = {
    "too_short": VALID_TEXT.partition(" ")[2],
    "repeated_phrases": f"{VALID_TEXT} {VALID_TEXT}",
    "repeated_lines": VALID_TEXT + "\nmenu" * 5,
    "many_symbols": VALID_TEXT.replace(" ", "# "),
    "few_letters": VALID_TEXT.replace("wordlike", "", 20),
    "shouting": VALID_TEXT.upper(),
    "long_words": VALID_TEXT.replace("wordlike", "x" * 20),
}


def measured(text):
    words = tokenize_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_metrics_are_computed_over_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *INVALID_TEXT_BY_RULE.values(),
        "a\n \n \na\r\na\n\n<&>",
        "a bc d ab c d",
    ]
    texts += [random_text(seed, 2 * seed, vocabulary=4) for seed in range(30)] + [
        random_text(0, 100_000, 60)
    ]
    rows = [*enumerate(texts), (None, VALID_TEXT), (None, VALID_TEXT)]
    metrics_df = evaluate_quality(documents(spark, rows), [], METRIC_NAMES)
    assert_same_rows(metrics_df, [(n, *measured(text), None, True) for n, text in rows])


def test_rules_reject_invalid_texts_in_any_order(spark):
    rows = list(enumerate([*INVALID_TEXT_BY_RULE.values(), None, VALID_TEXT]))
    docs = documents(spark, rows)
    rejection_reasons = collect_as_dict(
        evaluate_quality(docs, RULES), "doc_id", "rejected_by"
    )
    assert rejection_reasons == dict(
        enumerate([*INVALID_TEXT_BY_RULE, "too_short", None])
    )
    for cascade in (RULES[::-1], quality_rules.fit_cascade(docs)):
        assert_same_rows(
            quality_rules.drop_low_quality_documents(docs, cascade), whole(rows[-1:])
        )


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        TOO_SHORT,
        Rule("reached", lambda metrics: F.raise_error(metrics["n_words"]).isNull()),
    ]
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert quality_rules.drop_low_quality_documents(docs, cascade).isEmpty()
    assert not any(row.kept for row in evaluate_quality(docs, cascade).collect())


def test_rules_are_ordered_by_new_rejections_per_second():
    rule_stats = {
        "idle and slow": (9, []),
        "thorough": (8, range(10)),
        "redundant": (2, range(4)),
        "narrow": (1, [9]),
        "quick": (1, range(4)),
    }
    profiles = [
        RuleProfile(Rule(name, bool), seconds, frozenset(rejected))
        for name, (seconds, rejected) in rule_stats.items()
    ]
    order = [
        rule.name for rule in quality_rules.order_by_rejections_per_second(profiles)
    ]
    assert order == ["quick", "narrow", "thorough", "redundant", "idle and slow"]


def test_profiling_limits_sample_size_and_handles_empty_input(spark):
    [profile] = quality_rules.profile_rules(
        documents(spark, [(1, "")] * 500), [TOO_SHORT], 20
    )
    assert 0 < len(profile.rejected) <= 20 and profile.seconds > 0
    assert set(quality_rules.fit_cascade(documents(spark, []))) == set(RULES)
