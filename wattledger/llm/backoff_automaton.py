"""A backoff n-gram model represented as a weighted automaton with failure arcs.

Each history is a state, and each n-gram is an arc from its history's state, labeled with its last
symbol. A state with no arc for a symbol applies its backoff weight and follows the failure arc to
its suffix; the root has an arc for every symbol (Allauzen, Mohri and Roark, "Generalized
Algorithms for Constructing Statistical Language Models", 2003).

A failure arc drops the oldest word of a history. States that end in the same word therefore
back off only to each other and to the root, and can be built and traversed independently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from wattledger.llm.ngrams import (
    NULL_SYMBOL,
    RARE_SYMBOL_BASE,
    Unigrams,
    hash_ngrams,
    tally,
)


class RootState:
    """The empty-history state, covering the vocabulary plus `rare_symbols` with their `counts`."""

    order = 1

    def __init__(
        self, unigrams: Unigrams, rare_symbols: np.ndarray, counts: np.ndarray
    ) -> None:
        distinct, first_indices = np.unique(rare_symbols, return_index=True)
        self._unigrams = unigrams
        self._rare = pd.Index(distinct)
        self._counts = np.append(counts[first_indices], 0)

    def counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the count of each symbol, or 0 for unknown symbols."""
        is_rare = symbols >= RARE_SYMBOL_BASE
        counts = self._unigrams.counts[np.where(is_rare, NULL_SYMBOL, symbols)]
        counts[is_rare] = self._counts[self._rare.get_indexer(symbols[is_rare])]
        return counts

    def traverse(self, windows: np.ndarray) -> np.ndarray:
        """Return token log-probabilities. Counts default to 1, so singletons need not be stored."""
        return self._unigrams.log_probs(np.maximum(self.counts(windows[0]), 1))


class BackoffAutomaton:
    """An automaton that extends the lower-order model `failure` with histories one word longer.

    `ngram_counts` is a `tally` of windows and must cover every occurrence of its histories.
    """

    def __init__(
        self,
        failure: BackoffAutomaton | RootState,
        ngram_counts: np.ndarray,
        min_count: int,
        discount: float,
    ) -> None:
        self.failure = failure
        self.order = failure.order + 1
        if len(ngram_counts) - 1 > self.order:
            ngram_counts = tally(ngram_counts[: self.order], ngram_counts[-1])
        states, histories = pd.factorize(hash_ngrams(ngram_counts[1:-1]))
        history_counts = np.bincount(states, ngram_counts[-1])
        is_arc = (ngram_counts[-1] >= min_count) & (ngram_counts[-2] != NULL_SYMBOL)
        arcs, states = ngram_counts.compress(is_arc, 1), states[is_arc]
        probs = (arcs[-1] - discount) / history_counts[states]
        backoff_mass, lower_order_mass = (
            1 - np.bincount(states, arc_probs, len(histories))
            for arc_probs in (probs, 10 ** failure.traverse(arcs))
        )
        self._states = pd.Index(histories)
        self._arcs = pd.Index(hash_ngrams(arcs[:-1]))
        self._log_probs = np.append(np.log10(probs), 0.0)
        # A history followed by every symbol never backs off, so any finite weight is valid.
        self._backoffs = np.append(
            np.log10(backoff_mass / np.maximum(lower_order_mass, 1e-12)), 0.0
        )

    def traverse(self, windows: np.ndarray) -> np.ndarray:
        """Return each token's log-probability given its history, backing off if no arc matches."""
        arcs = self._arcs.get_indexer(hash_ngrams(windows[: self.order]))
        log_probs = self._log_probs[arcs]
        unmatched = windows[: self.order].compress(arcs < 0, 1)
        states = self._states.get_indexer(hash_ngrams(unmatched[1:]))
        log_probs[arcs < 0] = self._backoffs[states] + self.failure.traverse(unmatched)
        return log_probs
