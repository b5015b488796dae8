"""Winnowing fingerprints and banded alignment for finding known passages in a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

# Texts that share NGRAM_SIZE + WINDOW_SIZE - 1 consecutive alphanumerics share a fingerprint.
NGRAM_SIZE = 11
WINDOW_SIZE = 5

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATCH, _EDIT = 2, -1


class NormalizedText:
    """Text normalized to lowercase alphanumerics. Any other character is a word delimiter."""

    def __init__(self, text: str) -> None:
        case_folded = _build_case_folding_table().take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )
        is_alnum = case_folded > 0
        boundaries = np.flatnonzero(np.diff(is_alnum, prepend=False, append=False))
        self.text = text
        self.codes = case_folded[is_alnum]
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]

    def words(self, first: int = 0, stop: int | None = None) -> list[str]:
        """Return the lowercased words from index `first` up to, but excluding, `stop`."""
        spans = zip(
            self.starts[first:stop].tolist(),
            self.ends[first:stop].tolist(),
            strict=True,
        )
        return [self.text[start:end].lower() for start, end in spans]

    def word_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map character positions in the normalized text to word indices."""
        return np.searchsorted(
            np.cumsum(self.ends - self.starts), positions, side="right"
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum n-gram hashes and their offsets in the normalized text.

        This is winnowing (Schleimer, Wilkerson and Aiken, 2003), with all tied minima kept.
        """
        num_ngrams = len(self.codes) - NGRAM_SIZE + 1
        if num_ngrams < WINDOW_SIZE:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        hashes = np.zeros(num_ngrams, np.uint32)
        for shift in range(NGRAM_SIZE):
            hashes += self.codes[shift : shift + num_ngrams]
            hashes *= _HASH_MULTIPLIER
        minima = _reduce_sliding_windows(np.minimum, hashes)
        positions = np.flatnonzero(
            hashes
            == _reduce_sliding_windows(np.maximum, np.pad(minima, WINDOW_SIZE - 1))
        )
        return hashes[positions], positions


class Alignment(NamedTuple):
    """A local alignment with its score, matched keyword and word counts, and span in the text."""

    score: int = 0
    key_words: int = 0
    matched: int = 0
    first: int = 0
    last: int = 0


def find_banded_alignments(
    pattern: Sequence[str],
    is_keyword: Sequence[bool],
    words: Sequence[str],
    min_offset: int,
    max_offset: int,
) -> Iterator[Alignment]:
    """Yield the best local alignment (Smith-Waterman) ending at each pair of matching words.

    Pattern word `i` is aligned only with words `i + min_offset` through `i + max_offset`.
    """
    empty, prev_row = Alignment(), {}
    for i, pattern_word in enumerate(pattern):
        row = {}
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(words))):
            diagonal = prev_row.get(j - 1, empty)
            predecessor = max(diagonal, prev_row.get(j, empty), row.get(j - 1, empty))
            if predecessor.score + _EDIT > 0:
                row[j] = predecessor._replace(score=predecessor.score + _EDIT)
            if words[j] == pattern_word:
                score, num_keywords, num_matched, first, _ = diagonal
                extended = Alignment(
                    score + _MATCH,
                    num_keywords + is_keyword[i],
                    num_matched + 1,
                    first if num_matched else j,
                    j,
                )
                row[j] = max(row.get(j, empty), extended)
                yield extended
        prev_row = row


def _reduce_sliding_windows(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    num_windows = len(values) - WINDOW_SIZE + 1
    return reduce(
        reducer, (values[shift : shift + num_windows] for shift in range(WINDOW_SIZE))
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to lowercase if alphanumeric, otherwise to 0."""
    characters = map(chr, range(1 << 16))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else 0 for c in characters], np.uint32
    )
