"""A sort-based LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree labels a document with a different rotation of its MinHash signature. Sorting by label
puts the tree's leaves in order: every subtree is a contiguous range of rows, and each row is
adjacent to the document with which it has the longest common prefix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.batches import ColumnBatch, map_batches

# A label is the tree index, then that tree's own signature symbols, then symbols of the next tree.
_OWN_SYMBOLS = 8
_MAX_DEPTH = 15


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    `max_miss` bounds the probability that a pair at the similarity threshold shares no region
    (LSH bucket) in any of the `trees`; more similar pairs are missed far less often. A document's
    path through a tree ends at the first node with at most `leaf_size` documents.
    """

    trees: int = 40
    max_miss: float = 1e-5
    leaf_size: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.trees <= 256 or self.leaf_size < 1:
            raise ValueError(
                "a forest has 1 to 256 trees, and leaves of at least one document"
            )

    @property
    def symbols(self) -> int:
        """The MinHash signature length required by the forest."""
        return self.trees * _OWN_SYMBOLS

    def region_depth(self, similarity: float) -> int:
        """Return the longest prefix length whose miss rate at `similarity` is within `max_miss`."""
        for depth in range(_OWN_SYMBOLS, 0, -1):
            if (1 - similarity**depth) ** self.trees <= self.max_miss:
                return depth
        raise ValueError(
            f"{self.trees} trees are too few for a similarity of {similarity}"
        )


def assign_forest_leaves(
    signatures: DataFrame, config: ForestConfig, similarity: float
) -> DataFrame:
    """Return one row per document and tree where the document may share its region with another.

    A `region` is a subtree at `config.region_depth(similarity)`. Within it, a document's `crowd`
    is the deepest subtree on its path with more than `config.leaf_size` documents, falling back to
    the region, so denser regions are split by longer prefixes. Two columns are aggregated per
    document across all trees: `neighbour` is the document with the longest common prefix, and
    `centrality` is the sum of its path depths, which is highest at the center of a dense cluster.
    The range partitioning key includes the ID, so even identical labels are split across tasks.
    """
    min_depth = config.region_depth(similarity)
    tree = F.explode(F.sequence(F.lit(0), F.lit(config.trees - 1))).alias("tree")
    rotation = F.substring("twice", F.col("tree") * _OWN_SYMBOLS + 1, F.lit(_MAX_DEPTH))
    label = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), rotation).alias("label")
    sorted_labels = (
        signatures.select(
            "doc_id", "n_shingles", F.concat("signature", "signature").alias("twice")
        )
        .select("*", tree)
        .select(label, "doc_id", "n_shingles")
        .repartitionByRange("label", "doc_id")
        .sortWithinPartitions("label", "doc_id")
    )
    leaves = map_batches(
        sorted_labels,
        partial(
            map,
            partial(_scan_sorted_batch, floor=min_depth, leaf_size=config.leaf_size),
        ),
        "label binary, doc_id long, n_shingles long, depth long, shared long, neighbour long",
    )
    doc_window = Window.partitionBy("doc_id")
    nearest = F.max(
        F.when(F.col("shared") >= min_depth, F.struct("shared", "neighbour"))
    )
    cluster_depth = F.greatest(F.col("depth") - 1, F.lit(min_depth)).cast("int")
    return leaves.select(
        F.xxhash64(F.substring("label", 1, 1 + min_depth)).alias("region"),
        F.xxhash64(F.substring("label", F.lit(1), 1 + cluster_depth)).alias("crowd"),
        "doc_id",
        "n_shingles",
        nearest.over(doc_window)["neighbour"].alias("neighbour"),
        F.sum("depth").over(doc_window).alias("centrality"),
    )


def _scan_sorted_batch(
    batch: pa.RecordBatch, floor: int, leaf_size: int
) -> ColumnBatch:
    """Compute each row's adaptive depth and nearest neighbor within one sorted batch.

    The first and last rows are always emitted, since their regions may continue in another batch.
    """
    label_bytes = b"".join(batch["label"].to_numpy(zero_copy_only=False))
    labels = np.frombuffer(label_bytes, np.uint8).reshape(batch.num_rows, -1)
    prefix_lengths = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
    )
    prev_prefix_len = np.append(-1, prefix_lengths)
    next_prefix_len = np.append(prefix_lengths, -1)
    max_prefix_len = np.maximum(prev_prefix_len, next_prefix_len)

    # A path ends one level below the deepest subtree that still has more than `leaf_size` rows.
    padded = np.pad(prefix_lengths, leaf_size, constant_values=-1)
    subtree_depths = sliding_window_view(padded, leaf_size).min(axis=1)
    depth = sliding_window_view(subtree_depths, leaf_size + 1).max(axis=1) + 1

    rows = np.union1d(np.flatnonzero(max_prefix_len >= floor), [0, batch.num_rows - 1])
    neighbor_offsets = np.where(next_prefix_len[rows] > prev_prefix_len[rows], 1, -1)
    return {name: batch[name].take(rows) for name in batch.schema.names} | {
        "depth": np.maximum(depth[rows], floor),
        "shared": max_prefix_len[rows],
        "neighbour": batch["doc_id"].to_numpy()[rows + neighbor_offsets],
    }
