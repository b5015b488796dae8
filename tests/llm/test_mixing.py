"""Test source mixing against hand-computed targets and a sort-by-hash reference."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, whole, tokenize_words
from tests.rows import collect_as_dict
from wattledger.llm import mixing
from wattledger.runtime.frames import create_small_dataframe

SIZES_SCHEMA = "doc_id long, source string, size long"
DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def make_weights_df(spark, **source_weights):
    return create_small_dataframe(
        spark, source_weights.items(), "source string, weight double"
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    """Weight-5 sources are capped at 20, 500 and 600 of 1,500. The remaining 380 is split 2:1."""
    sizes = {"B": 10, "a": 200, "b": 240, "é": 250, "😀": 0, "\uffff": 0, None: 300}
    sizes_df = create_small_dataframe(
        spark, ((n, *item) for n, item in enumerate(sizes.items())), SIZES_SCHEMA
    )
    weights_df = mixing.assign_round_robin_weights(sizes_df, (5, 2, 1))
    expected = {"B": 5, "a": 2, "b": 1, "é": 5, "\uffff": 2, "😀": 1, None: 5}
    assert collect_as_dict(weights_df, "source", "weight") == expected
    report_df = mixing.mix_report(
        sizes_df, mixing.plan_mix(sizes_df, weights_df, [1.5], max_passes=2), 1.5
    )
    targets = [20.0, 380 * 2 / 3, 380 / 3, 500.0, 0.0, 0.0, 600.0]
    assert_same_rows(report_df.select("doc_id", "target"), enumerate(targets))


def test_thresholds_match_sorted_cutoffs_and_larger_budgets_yield_supersets(spark):
    choice = random.Random(0).choice
    budgets = (0, 0.2, 0.9, 1.7, 5)
    rows = [(n, choice("aaabc"), choice([0, 1, 5, 40, 900])) for n in range(20_000)]
    sizes_df = create_small_dataframe(spark, rows, SIZES_SCHEMA)
    plan = mixing.plan_mix(
        sizes_df, make_weights_df(spark, a=1, b=1), budgets, max_passes=3, seed=7
    )
    hashed_df = sizes_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(7, doc_id), 4) AS hash"
    )
    ids_by_source = defaultdict(list)
    for row in hashed_df.orderBy("hash").collect():
        ids_by_source[row.source].append(row.doc_id)

    previous_mix = Counter()
    for budget in budgets:
        report = {
            row.doc_id: row
            for row in mixing.mix_report(sizes_df, plan, budget).collect()
        }
        for ids in ids_by_source.values():
            source_rows = [report[doc_id] for doc_id in ids]
            target, copies = source_rows[0].target, [row.copies for row in source_rows]
            assert copies == sorted(copies, reverse=True) and copies[0] <= min(
                copies[-1] + 1, 3
            )
            cumulative_sizes = accumulate(
                (row.size for row in source_rows * 3), initial=0
            )
            min_error = min(abs(total - target) for total in cumulative_sizes)
            assert abs(sum(row.taken for row in source_rows) - target) <= min_error + 1
        mix = Counter({doc_id: row.copies for doc_id, row in report.items()})
        assert previous_mix <= mix and not any(
            mix[doc_id] for doc_id in ids_by_source["c"]
        )
        previous_mix = mix


@pytest.mark.parametrize("broadcast_sources", [0, mixing.BROADCAST_SOURCES])
def test_mix_replicates_full_rows_by_reported_copy_count(
    spark, monkeypatch, broadcast_sources
):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", broadcast_sources)
    rows = [
        (n, [None, "", "a"][n % 3], text) for n, text in enumerate(EDGE_CASE_TEXTS * 9)
    ]
    rows += [rows[5], (None, "a", "no id")]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    sizes_df = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(
        sizes_df,
        mixing.assign_round_robin_weights(sizes_df, (5, 2, 1)),
        [1.5],
        max_passes=2,
    )
    report = {
        row.doc_id: row for row in mixing.mix_report(sizes_df, plan, 1.5).collect()
    }
    assert all(report[n].size == len(tokenize_words(text)) for n, _, text in rows)
    assert {row.copies for row in report.values()} == {0, 1, 2}
    expected = whole(row for row in rows for _ in range(report[row[0]].copies))
    assert_same_rows(mixing.apply_mix(docs.repartition(5), plan, 1.5), expected)


def test_handles_empty_input_and_rejects_unplanned_budget(spark):
    sizes_df = mixing.compute_document_sizes(table(spark, [], DOCUMENTS_SCHEMA))
    plan = mixing.plan_mix(sizes_df, mixing.assign_round_robin_weights(sizes_df, [1]))
    assert mixing.mix_report(sizes_df, plan, 1).isEmpty()
    with pytest.raises(ValueError, match="has the budgets"):
        mixing.mix_report(sizes_df, plan, 2)
