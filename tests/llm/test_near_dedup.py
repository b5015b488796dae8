"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    whole,
    tokenize_words,
)
from wattledger.llm.lsh_forest import ForestConfig, assign_forest_leaves
from wattledger.llm.near_dedup import (
    SimilarityConfig,
    _with_hub,
    drop_near_duplicates,
    find_near_duplicates,
)
from wattledger.llm.shingles import compute_minhash_sketches
from wattledger.runtime.frames import create_small_dataframe


def get_shingles(text, width):
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, similarity):
    shingles = {
        doc_id: get_shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    components, threshold = {doc_id: {doc_id} for doc_id in shingles}, Fraction(
        str(similarity.threshold)
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n, _ in rows
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus of hard cases for near-duplicate detection.

    Includes star-shaped and dense clusters near the similarity threshold, a transitive chain,
    documents that share a passage, exact duplicates and edge-case texts.
    """
    rng = random.Random(1)
    star_center = random_text(1, 150)
    cluster_base = random_text(2, 150)
    passage = random_text(3, 80)
    texts = [
        star_center,
        *(
            apply_random_edits(star_center, rng.choice([3, 4, 5]), rng)
            for _ in range(200)
        ),
    ]
    texts += [
        apply_random_edits(cluster_base, rng.choice([2, 3, 3, 4, 6]), rng)
        for _ in range(200)
    ]
    texts += [f"{passage} {random_text(100 + n, 3 + n % 40)}" for n in range(120)]
    chain_words = random_text(4, 700).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 7)]
    long_text = random_text(5, 60_000)
    texts += [
        long_text,
        apply_random_edits(long_text, 500, rng),
        *[random_text(6, 30)] * 300,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    return rows + rows[:3]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 0.85, block_shingles=3000)],
    ids=["usual", "blocks"],
)
def test_connected_components_match_brute_force(spark, similarity):
    rows = make_edge_case_corpus()
    actual_df = find_near_duplicates(documents(spark, rows), similarity)
    assert_same_rows(actual_df, brute_force_dedup(rows, similarity))


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = random_text(7, 24).split()
    full_text = " ".join(words)
    sixteen_shingles = " ".join(words[:20])
    expected = [
        (1, full_text),
        (3, " ".join(words[5:])),
        (4, None),
        (5, ""),
        (None, full_text),
    ]
    rows = [*expected, (2, sixteen_shingles), (6, full_text.upper()), expected[0]]
    assert_same_rows(drop_near_duplicates(documents(spark, rows)), whole(expected))


def test_minhash_estimates_jaccard_and_original_has_highest_centrality(spark):
    rng = random.Random(2)
    original = random_text(8, 400)
    forest = ForestConfig()
    rows = [
        (0, original),
        *((n, apply_random_edits(original, 10, rng)) for n in range(1, 100)),
    ]
    signatures_df = compute_minhash_sketches(documents(spark, rows), 3, forest.symbols)
    signatures = np.array(
        [list(row.signature) for row in signatures_df.orderBy("doc_id").collect()]
    )
    shingles = [get_shingles(text, 3) for _, text in rows]
    mean_jaccard = np.mean(
        [len(shingles[0] & other) / len(shingles[0] | other) for other in shingles]
    )
    assert (signatures == signatures[0]).mean() == pytest.approx(
        mean_jaccard, abs=0.015
    )
    assert (
        assign_forest_leaves(signatures_df, forest, 0.85)
        .orderBy("centrality")
        .tail(1)[0]
        .doc_id
        == 0
    )


def test_dense_regions_use_longer_prefixes_than_sparse_regions(spark):
    # Synthetic signatures; the first eight symbols determine the region.
    signatures = [b"aaaaaaaaxxxxxxxx"] * 6 + [b"aaaaaaaayyyyyyyy"] * 6
    signatures += [b"bbbbbbbbvvvvvvvv", b"bbbbbbbbwwwwwwww"]
    rows = [(n, 1, signature) for n, signature in enumerate(signatures)]
    signatures_df = create_small_dataframe(
        spark, rows, "doc_id long, n_shingles long, signature binary"
    )
    hubs_df = _with_hub(
        assign_forest_leaves(signatures_df, ForestConfig(trees=2), 1)
    ).select("doc_id", "hub")
    assert_same_rows(hubs_df, list(enumerate([5] * 6 + [11] * 6 + [13] * 2)))


def test_region_depth_decreases_at_lower_thresholds():
    assert [
        ForestConfig().region_depth(threshold) for threshold in (1, 0.85, 0.8, 0.6)
    ] == [8, 8, 6, 2]
    with pytest.raises(ValueError, match="too few"):
        ForestConfig(trees=2).region_depth(0.8)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
