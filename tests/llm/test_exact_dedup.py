"""Test exact deduplication against a pure-Python reference."""

from collections import defaultdict
from hashlib import sha256

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    whole,
    tokenize_words,
)
from tests.rows import column
from wattledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"hot{' ' * (n % 4)}text" for n in range(200)),
    *(random_text(n % 150, 5) for n in range(400)),
    *[random_text(0, 100_000)] * 2,
    "😀😀 x",
    "😀 😀x",
]
ROWS = [*enumerate(TEXTS), (13, TEXTS[13]), (None, "word"), (None, "alone")]


def groups():
    rows_by_digest = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        rows_by_digest[
            sha256("".join(tokenize_words(row[1])).encode()).hexdigest()
        ].append(row)
    return rows_by_digest


@pytest.mark.parametrize("counters", [3, 10_000])
def test_keeps_longest_text_then_lowest_id_regardless_of_heavy_hitter_split(
    spark, counters
):
    docs = documents(spark, ROWS)
    assert_same_rows(
        find_exact_duplicates(docs, counters),
        [
            (row[0], group[0][0], len(group), row == group[0], digest)
            for digest, group in groups().items()
            for row in group
        ],
    )
    expected = whole(group[0] for group in groups().values())
    assert_same_rows(drop_exact_duplicates(docs, counters), expected)


def test_finds_all_heavy_hitters_across_batches_and_partitions(spark):
    digest = "CASE WHEN id % 9 = 0 THEN 'spread' WHEN id < 11000 THEN 'early' ELSE string(id) END"
    digests_df = spark.range(0, 90_000, 1, 3).selectExpr(f"binary({digest}) AS digest")
    heavy_hitters = column(find_heavy_hitters(digests_df, counters=9), "digest")
    assert len(heavy_hitters) <= 9 and {b"spread", b"early"} <= set(heavy_hitters)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
