"""Encode texts as sequences of integer symbols and extract n-grams as sliding windows.

Frequent words are encoded compactly by their rank in the alphabet. All other words use a 62-bit
hash, so the encoding does not limit the vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.llm.batches import split_words

# Padding for window positions before the start of a text.
NULL_SYMBOL = 0
# End-of-text token, which is also the context for the next text's first word.
END = 1
# Lower bound of the symbol range for words outside the alphabet.
RARE_SYMBOL_BASE = 1 << 62

# Matches the seed used by Spark's `xxhash64`.
_SEED = 42
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


class EncodedTexts(NamedTuple):
    """Concatenated texts, each ending in `END`. Text `i` is `symbols[bounds[i]:bounds[i + 1]]`."""

    symbols: np.ndarray
    bounds: np.ndarray

    def windows(self, order: int) -> np.ndarray:
        """Return a matrix with one column per token, where row `k` holds the symbol at lag `k`."""
        windows = np.empty((order, len(self.symbols)), np.int64)
        windows[0] = self.symbols
        for lag in range(1, order):
            windows[lag] = np.roll(self.symbols, lag)
            if lag > 1:
                windows[lag, windows[lag - 1] <= END] = NULL_SYMBOL
        return windows


@dataclass(frozen=True)
class Unigrams:
    """Counts of the symbols below `RARE_SYMBOL_BASE`, plus total and distinct token counts."""

    counts: np.ndarray
    tokens: int
    distinct: int

    # Additive smoothing pseudocount for every token, including the unknown word.
    PRIOR = 0.1

    def log_probs(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed log10 probabilities for tokens with the given counts."""
        return np.log10(
            (counts + self.PRIOR) / (self.tokens + self.PRIOR * (self.distinct + 1))
        )


def encode_texts(texts: pa.Array, alphabet: pa.Array) -> EncodedTexts:
    """Split texts into words and encode each word as a symbol."""
    words = split_words(texts)
    indices = pc.index_in(alphabet, words.distinct).fill_null(-1).to_numpy()
    symbols = np.zeros(len(words.distinct), np.int64)
    symbols[indices[indices >= 0]] = np.flatnonzero(indices >= 0) + END + 1
    rare_words = words.distinct.filter(symbols == NULL_SYMBOL).cast(pa.large_binary())
    hashes = [
        xxhash.xxh64_intdigest(word, _SEED)
        for word in rare_words.to_numpy(zero_copy_only=False)
    ]
    symbols[symbols == NULL_SYMBOL] = (np.array(hashes, np.uint64) >> 2).view(
        np.int64
    ) + RARE_SYMBOL_BASE
    return EncodedTexts(
        np.insert(symbols[words.codes], words.bounds[1:], END),
        words.bounds + np.arange(len(words.bounds)),
    )


def rare_symbol(word: Column | str) -> Column:
    """Return the symbol that `encode_texts` assigns to a word outside the alphabet."""
    return F.shiftrightunsigned(F.xxhash64(word), 2) + RARE_SYMBOL_BASE


def hash_ngrams(windows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each window."""
    hashes = np.zeros(windows.shape[1], np.uint64)
    for symbols in windows:
        hashes += symbols.view(np.uint64)
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> 32
    return hashes.view(np.int64)


def tally(windows: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Deduplicate windows and append a row of their summed `counts` (1 per window by default)."""
    group_ids, unique_hashes = pd.factorize(hash_ngrams(windows))
    unique_indices = np.zeros(len(unique_hashes), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return np.vstack(
        [
            windows.take(unique_indices, 1),
            np.bincount(group_ids, counts).astype(np.int64),
        ]
    )
