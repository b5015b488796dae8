"""Detect license notices in documents and report the coverage and span of each match.

An inverted index of the templates' winnowed fingerprints is shipped to every task. When a document
shares enough fingerprints with a template at about the same offset, the two are compared with a
word-level banded alignment around that offset. Documents are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import MEBIBYTE, ColumnBatch, map_texts, offsets
from wattledger.llm.license_templates import TEMPLATES, Template
from wattledger.llm.text_matching import (
    Alignment,
    NormalizedText,
    find_banded_alignments,
)

_MATCH_SCHEMA = (
    "struct<license string, coverage double, matched_words int, start long, end long>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    min_fingerprint_ratio: float = 0.1,
    band: int = 12,
) -> DataFrame:
    """Return one row per document with its `doc_id` and `matches`, ordered by position.

    Each match holds the template's `license`, the number of `matched_words`, their fraction of the
    template (`coverage`), and the zero-based code point span [`start`, `end`). Matching ignores
    case, punctuation and line breaks, and tolerates word substitutions, deletions and insertions
    of up to `band` words at a time. A match must reach `min_coverage` of the template or of its
    opening, if it has one. Among overlapping matches, the highest-scoring one is reported, with
    ties broken by template order.

    Null or empty texts have no matches. Rows are scanned independently, regardless of ID.
    """
    index = _TemplateIndex(templates, min_coverage, min_fingerprint_ratio, band)
    return map_texts(
        docs, index.scan, f"doc_id long, matches array<{_MATCH_SCHEMA}>", MEBIBYTE // 4
    )


def summarize_licenses(scan_results: DataFrame) -> DataFrame:
    """Count `documents` per `license`. Documents without a notice are counted under null."""
    license_col = F.explode_outer(F.array_distinct("matches.license")).alias("license")
    return (
        scan_results.select(license_col)
        .groupBy("license")
        .agg(F.count("*").alias("documents"))
    )


class _CompiledTemplate:
    """A template's words, required-keyword flags and (fingerprint, word index) pairs."""

    def __init__(self, template: Template) -> None:
        normalized = NormalizedText(template.text)
        keyword_spans = [
            match.span() for match in re.finditer(r"\{[^}]*}", template.text)
        ]
        hashes, positions = normalized.fingerprints()
        if not len(hashes):
            raise ValueError(
                f"a template of {template.license} is too short to be found"
            )
        self.license = template.license
        self.words = normalized.words()
        self.is_key = [
            any(a < start < b for a, b in keyword_spans) for start in normalized.starts
        ]
        self.prints = list(
            zip(
                hashes.tolist(),
                normalized.word_numbers(positions).tolist(),
                strict=True,
            )
        )
        self.opening = NormalizedText(template.opening or template.text).words()
        self.opening_prints = sum(
            word_idx < len(self.opening) for _, word_idx in self.prints
        )


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        min_fingerprint_ratio: float,
        band: int,
    ) -> None:
        self.patterns = [_CompiledTemplate(template) for template in templates]
        self.min_coverage = min_coverage
        self.min_share = min_fingerprint_ratio
        self.band = band
        self.postings = defaultdict(list)
        for template_id, pattern in enumerate(self.patterns):
            for fingerprint, word_idx in pattern.prints:
                self.postings[fingerprint].append((template_id, word_idx))
        self.known = pa.array(self.postings.keys(), pa.uint32())

    def scan(self, doc_ids: pa.Array, texts: pa.Array) -> ColumnBatch:
        """Fingerprint the concatenated batch, then align each document with its candidate templates."""
        texts = texts.to_pylist()
        normalized = NormalizedText("\n".join(texts))
        text_starts = offsets([len(text) + 1 for text in texts])
        word_offsets = np.searchsorted(normalized.starts, text_starts).tolist()

        matches = [[] for _ in texts]
        for row, candidate_starts in self._look_up(normalized, word_offsets).items():
            candidates = self._align(
                normalized,
                range(word_offsets[row], word_offsets[row + 1]),
                candidate_starts,
            )
            for alignment, pattern in _drop_overlapping_matches(candidates):
                coverage = alignment.matched / len(pattern.words)
                span = (
                    normalized.starts[alignment.first],
                    normalized.ends[alignment.last],
                )
                start, end = (int(position - text_starts[row]) for position in span)
                matches[row].append(
                    (pattern.license, coverage, alignment.matched, start, end)
                )
        return {"doc_id": doc_ids, "matches": matches}

    def _look_up(
        self, normalized: NormalizedText, word_offsets: list[int]
    ) -> dict[int, dict[int, list[int]]]:
        """Return the template start offset implied by each shared fingerprint, by row and template."""
        hashes, positions = normalized.fingerprints()
        is_known = pc.is_in(hashes, self.known).to_numpy(zero_copy_only=False)
        word_indices = normalized.word_numbers(positions[is_known])
        rows = np.searchsorted(word_offsets, word_indices, side="right") - 1
        candidate_starts = defaultdict(lambda: defaultdict(list))
        for fingerprint, word_idx, row in np.column_stack(
            [hashes[is_known], word_indices, rows]
        ).tolist():
            for template_id, template_word_idx in self.postings[fingerprint]:
                candidate_starts[row][template_id].append(word_idx - template_word_idx)
        return candidate_starts

    def _align(
        self,
        normalized: NormalizedText,
        doc_range: range,
        candidate_starts: dict[int, list[int]],
    ) -> Iterator[tuple[Alignment, _CompiledTemplate]]:
        for template_id in sorted(candidate_starts):
            pattern = self.patterns[template_id]
            for low, high in self._bands(
                sorted(candidate_starts[template_id]), pattern
            ):
                offset = max(low, doc_range.start)
                words = normalized.words(
                    offset, min(high + len(pattern.words), doc_range.stop)
                )
                for alignment in self._sufficient(
                    pattern, words, low - offset, high - offset
                ):
                    yield alignment._replace(
                        first=offset + alignment.first, last=offset + alignment.last
                    ), pattern

    def _sufficient(
        self, pattern: _CompiledTemplate, words: list[str], low: int, high: int
    ) -> Iterator[Alignment]:
        """Yield alignments that reach the minimum coverage or extend an opening match that does."""

        def is_valid_match(alignment: Alignment, expected_words: list[str]) -> bool:
            has_all_keywords = alignment.key_words == sum(pattern.is_key)
            return (
                has_all_keywords
                and alignment.matched / len(expected_words) >= self.min_coverage
            )

        opening_starts = set()
        if pattern.opening != pattern.words:
            openings = find_banded_alignments(
                pattern.opening, pattern.is_key, words, low, high
            )
            opening_starts = {
                alignment.first
                for alignment in openings
                if is_valid_match(alignment, pattern.opening)
            }
        for alignment in find_banded_alignments(
            pattern.words, pattern.is_key, words, low, high
        ):
            if is_valid_match(
                alignment,
                pattern.opening if alignment.first in opening_starts else pattern.words,
            ):
                yield alignment

    def _bands(
        self, sorted_offsets: list[int], pattern: _CompiledTemplate
    ) -> Iterator[tuple[int, int]]:
        """Yield the alignment band around each cluster of offsets with enough fingerprint hits."""
        gaps = (
            i
            for i in range(1, len(sorted_offsets))
            if sorted_offsets[i] - sorted_offsets[i - 1] > self.band
        )
        for start, stop in pairwise([0, *gaps, len(sorted_offsets)]):
            if stop - start >= self.min_share * pattern.opening_prints:
                yield sorted_offsets[start] - self.band, sorted_offsets[
                    stop - 1
                ] + self.band


def _drop_overlapping_matches(
    candidates: Iterator[tuple[Alignment, _CompiledTemplate]],
) -> list[tuple[Alignment, _CompiledTemplate]]:
    selected, covered_positions = [], set()
    for alignment, pattern in sorted(candidates, key=lambda match: -match[0].score):
        span = range(alignment.first, alignment.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append((alignment, pattern))
    return sorted(selected, key=lambda match: match[0].first)
