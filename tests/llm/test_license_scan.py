"""Test license detection on synthetic text with intact and deliberately corrupted notices."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from wattledger.llm.license_scan import summarize_licenses, scan_licenses
from wattledger.llm.license_templates import TEMPLATES, Template
from wattledger.llm.text_matching import (
    NGRAM_SIZE,
    WINDOW_SIZE,
    NormalizedText,
    find_banded_alignments,
)

MIT = TEMPLATES[0].text.strip()


def scan_texts(spark, *texts):
    matches = dict(scan_licenses(documents(spark, enumerate(texts))).collect())
    return [
        [
            (match.license, match.coverage, text[match.start : match.end])
            for match in matches[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_each_template_fully_matches_only_its_own_license(spark):
    notices = [
        re.sub("[{}]", "", template.text).strip(" \n.") for template in TEMPLATES
    ]
    texts = (
        f"😀é {random_text(n, 40)}\n{notice}. {random_text(-n, 9)}"
        for n, notice in enumerate(notices)
    )
    expected = [
        [(t.license, 1.0, notice)] for t, notice in zip(TEMPLATES, notices, strict=True)
    ]
    assert scan_texts(spark, *texts) == expected


def test_formatting_is_ignored_and_edits_reduce_coverage(spark):
    words = re.findall(r"\w+", MIT)
    commented = "\n * ".join(words).upper()
    edited = " ".join(
        [*words[:20], "Acme Ltd", *words[20:40], *words[45:60], "x", *words[61:]]
    )
    assert scan_texts(spark, commented, edited, " ".join(words[:40])) == [
        [("MIT", 1.0, commented)],
        [("MIT", (len(words) - 6) / len(words), edited)],
        [],
    ]


def test_span_and_coverage_are_based_on_full_notice(spark):
    opening = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at"""
    with_url = f"{opening} http://www.apache.org/licenses/LICENSE-2.0"
    full_notice = f"""{with_url} Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License"""
    word_counts = {
        text: len(re.findall(r"\w+", text)) for text in (opening, with_url, full_notice)
    }
    expected = [
        [("Apache-2.0", count / word_counts[full_notice], text)]
        for text, count in word_counts.items()
    ]
    assert (
        scan_texts(spark, *(f"{text}. {random_text(1, 80)}" for text in word_counts))
        == expected
    )


def test_opening_alone_is_reported_as_partial_match(spark):
    templates = [t for t in TEMPLATES if t.opening not in ("", t.text)]
    openings = [re.sub("[{}]", "", t.opening).strip(" \n.") for t in templates]
    actual = [
        (spdx, coverage < 1, span)
        for [(spdx, coverage, span)] in scan_texts(spark, *openings)
    ]
    assert actual == [
        (t.license, True, opening)
        for t, opening in zip(templates, openings, strict=True)
    ]
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0"} <= {
        t.license for t in templates
    }


def test_ignores_similar_phrases_and_notices_spanning_documents(spark):
    texts = [
        "Released under the XYZ License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert scan_texts(spark, *texts, *["reserved. Not all rights"] * 6) == [[]] * 8


def test_reports_all_notices_in_long_text_in_order(spark):
    text = f"{'All rights reserved. ' * 3}{random_text(0, 200_000)} licensed under CC BY-NC 4.0"
    [matches] = scan_texts(spark, text)
    assert [span for *_, span in matches] == ["All rights reserved"] * 3 + [text[-27:]]


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, MIT), (None, MIT)]
    summary_df = summarize_licenses(scan_licenses(documents(spark, rows)))
    assert_same_rows(summary_df, [(None, len(EDGE_CASE_TEXTS)), ("MIT", 2)])
    assert scan_texts(spark, None) == [[]]
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(documents(spark, []), [Template("X", "MIT")])


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=NGRAM_SIZE + WINDOW_SIZE - 1), st.text(), st.text())
def test_passage_fingerprints_are_preserved_in_any_context(passage, prefix, suffix):
    standalone, embedded = (
        NormalizedText(t).fingerprints()[0]
        for t in (passage, prefix + passage + suffix)
    )
    assert set() < set(standalone) <= set(embedded)


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=20), st.integers(-12, 5))
def test_alignment_score_matches_smith_waterman_within_band(pattern, words, band_start):
    scores = {}
    for i, pattern_word in enumerate(pattern):
        for j, word in enumerate(words):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                2 if word == pattern_word else -1
            )
            gap = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = (
                max(0, diagonal, gap) if band_start <= j - i <= band_start + 10 else 0
            )
    alignments = find_banded_alignments(
        pattern, [False] * len(pattern), words, band_start, band_start + 10
    )
    assert max((a.score for a in alignments), default=0) == max(
        scores.values(), default=0
    )
