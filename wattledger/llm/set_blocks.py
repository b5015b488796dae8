"""Blockwise Jaccard similarity verification on full shingle sets.

A matrix product compares a block's members with each other and with its probe documents
(`is_guest`). Each task emits only enough links to connect the matches, so the output grows
linearly with the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.batches import ColumnBatch, map_batches

# Overhead added to each set's size when filling blocks, to cap the number of short documents.
DOCUMENT_WEIGHT = 256

_MATRIX_COLUMNS = 2048
_LINKS_PER_BATCH = 10_000


class _BlockEntry(NamedTuple):
    block: int
    is_guest: bool
    doc_id: int
    shingles: np.ndarray


def find_verified_links(
    block_assignments: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_weight: int,
) -> DataFrame:
    """Return links (`doc_id`, `other`) that connect the similar documents within each block.

    `block_assignments` has `block`, `doc_id` and `is_guest`; `shingle_sets` has each document's
    `shingles`. A task holds a block's members in memory and streams any number of probe documents
    in batches of about `block_weight` total weight.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        doc_ids, other_ids = [], []
        for _, block in groupby(_read_block_entries(batches), attrgetter("block")):
            for members, probes in _iter_comparison_batches(block, block_weight):
                for min_id, *duplicate_ids in _find_similar_groups(
                    members, probes, threshold
                ):
                    doc_ids += duplicate_ids
                    other_ids += [min_id] * len(duplicate_ids)
                if len(doc_ids) >= _LINKS_PER_BATCH:
                    yield {"doc_id": doc_ids, "other": other_ids}
                    doc_ids, other_ids = [], []
        yield {"doc_id": doc_ids, "other": other_ids}

    entries_df = block_assignments.join(shingle_sets, "doc_id").repartition("block")
    return map_batches(
        entries_df.sortWithinPartitions("block", "is_guest"),
        verify_partition,
        "doc_id long, other long",
    )


def _read_block_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockEntry]:
    for batch in batches:
        hashes, offsets = (
            batch["shingles"].values.to_numpy(),
            batch["shingles"].offsets.to_pylist(),
        )
        shingle_sets = (hashes[start:stop] for start, stop in pairwise(offsets))
        yield from map(
            _BlockEntry,
            *(batch[name].to_pylist() for name in _BlockEntry._fields[:3]),
            shingle_sets,
        )


def _iter_comparison_batches(
    block: Iterable[_BlockEntry], weight_limit: int
) -> Iterator[tuple[list[_BlockEntry], list[_BlockEntry]]]:
    """Yield the block's members with each batch of probes. Members must come first in `block`."""
    members, probes, weight = [], [], 0
    for entry in block:
        if not entry.is_guest:
            members.append(entry)
            continue
        if weight >= weight_limit:
            yield members, probes
            probes, weight = [], 0
        probes.append(entry)
        weight += len(entry.shingles) + DOCUMENT_WEIGHT
    yield members, probes


def _find_similar_groups(
    members: list[_BlockEntry], probes: list[_BlockEntry], threshold: Fraction
) -> Iterator[list[int]]:
    """Yield the sorted IDs of each connected component of the similarity graph.

    Only pairs that include at least one member are compared.
    """
    entries = members + probes
    num_members = len(members)
    sizes = np.array([len(entry.shingles) for entry in entries])
    intersection = _intersection_sizes(
        [entry.shingles for entry in entries], num_members
    )
    union = sizes[:num_members, None] + sizes - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    np.fill_diagonal(is_similar, False)

    unvisited = is_similar.any(axis=1)
    while unvisited.any():
        frontier = component = np.arange(len(entries)) == unvisited.argmax()
        while frontier.any():
            neighbors = is_similar[frontier[:num_members]].any(axis=0)
            neighbors[:num_members] |= is_similar[:, frontier].any(axis=1)
            frontier, component = neighbors & ~component, component | neighbors
        unvisited &= ~component[:num_members]
        yield sorted(entries[row].doc_id for row in np.flatnonzero(component))


def _intersection_sizes(shingle_sets: list[np.ndarray], num_members: int) -> np.ndarray:
    """Count the shingles that each of the first `num_members` sets shares with every other set."""
    hashes = np.concatenate(shingle_sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_ids = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])[
        order
    ]
    is_repeat = hashes[1:] == hashes[:-1]
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    counts = np.zeros((num_members, len(shingle_sets)), np.int64)
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros(
            (len(shingle_sets), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        matrix[set_ids[chunk], columns[chunk] - start] = 1
        counts += (matrix[:num_members] @ matrix.T).astype(np.int64)
    return counts
