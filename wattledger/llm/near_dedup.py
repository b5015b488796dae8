"""Near-duplicate detection with an LSH forest over MinHash signatures.

1. Documents with the same shingle set form an equivalence class. Only one representative per
   class is indexed in the forest.
2. Initial candidate groups form at the forest's adaptive depth. A document's hub is the most
   central document in its sub-buckets (`crowd`), and it is compared with a group of documents
   that share that hub. It is also compared with the hub, its longest-common-prefix neighbour and
   the centre of its LSH buckets (`region`). This connects nearly every duplicate cluster, at a
   cost linear in the cluster size.
3. In regions that still contain several components, counting the shingles shared across
   components prunes most documents, such as those that only share a passage. Remaining candidates
   outside the largest component are replicated to the region's other blocks, so large buckets
   cannot cause missed links.

Every link is verified on the full shingle sets, so there are no false positives. A link is missed
only if the two documents share no region in any tree; `ForestConfig.max_miss` bounds that risk.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm import shingles
from wattledger.llm.columns import pack_rows, unpack_rows
from wattledger.llm.lsh_forest import ForestConfig, assign_forest_leaves
from wattledger.llm.set_blocks import DOCUMENT_WEIGHT, find_verified_links
from wattledger.operators.components import connected_components
from wattledger.operators.joins import salted_join, sparse_anti_join, sparse_semi_join
from wattledger.runtime.scratch import Materializer, materialize, workspace

# Groups are assigned by hash, so they must be much smaller than a block to keep blocks balanced.
_GROUPS_PER_BLOCK = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles, after ASCII
    lowercasing, have a Jaccard similarity of at least `threshold`. A task compares about
    `block_shingles` shingles against the same number at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    forest: ForestConfig = ForestConfig()
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Each connected component is identified by its smallest document ID, and that document is kept.
    A text shorter than the shingle length forms a single shingle. Documents with no words or a
    null ID are never linked and are always kept. Duplicate rows get the same result, and an ID
    shared by several texts may merge their components.
    """
    with workspace(docs.sparkSession) as checkpoint:
        sketches = shingles.compute_minhash_sketches(
            docs, config.shingle_words, config.forest.symbols
        )
        sketches = checkpoint(sketches)
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        classes = eligible.groupBy("digest", "n_shingles", "signature")
        classes = checkpoint(classes.agg(F.min("doc_id").alias("doc_id")))

        labelled = _with_component(
            classes, _find_class_components(docs, classes, config, checkpoint)
        )
        components_by_digest = labelled.select("digest", "component")
        doc_components = salted_join(
            sketches, components_by_digest, ["digest"], "doc_id"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(component, doc_id)) AS component_id",
        )
        return materialize(
            doc_components.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, deduplicated by non-null ID."""
    grouped = (
        find_near_duplicates(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = grouped.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("repeats")
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR repeats > 1"))

    packed = pack_rows(docs, doc_id=F.col("doc_id").cast("long"))
    unique_rows = sparse_anti_join(packed, duplicate_ids, ["doc_id"])
    repeated_rows = sparse_semi_join(packed, duplicate_ids.filter("kept"), ["doc_id"])
    return unpack_rows(
        unique_rows.unionByName(repeated_rows.dropDuplicates(["doc_id"]))
    )


def _find_class_components(
    docs: DataFrame,
    classes: DataFrame,
    config: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the `component` of each class representative (`node`) that has a link."""
    leaves = checkpoint(assign_forest_leaves(classes, config.forest, config.threshold))
    members = checkpoint(
        _with_block(checkpoint(_with_hub(leaves)), config.block_shingles)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    candidate_texts = sparse_semi_join(texts, members, ["doc_id"]).distinct()
    shingle_sets = checkpoint(
        shingles.compute_shingle_sets(candidate_texts, config.shingle_words)
    )
    threshold = Fraction(config.threshold).limit_denominator()

    def verify_links(assignments: DataFrame) -> DataFrame:
        return find_verified_links(
            assignments, shingle_sets, threshold, config.block_shingles
        )

    components = connected_components(
        verify_links(_assign_initial_blocks(members)), "doc_id", "other"
    )

    labelled = _with_component(members.select("doc_id", "block"), components)
    labelled = checkpoint(leaves.select("region", "doc_id").join(labelled, "doc_id"))
    unresolved = _find_unresolved_candidates(
        checkpoint(_filter_split_regions(labelled)), shingle_sets, threshold, checkpoint
    )
    extra_links = checkpoint(
        verify_links(_assign_expanded_blocks(unresolved, checkpoint))
    )
    return (
        components
        if extra_links.isEmpty()
        else connected_components(extra_links.union(components), "doc_id", "other")
    )


def _with_hub(leaves: DataFrame) -> DataFrame:
    """Return one row for each document that shares a region with another.

    `centre` is the most central document in its regions, and `hub` the one in its sub-buckets.
    """
    most_central = F.max(F.struct("centrality", "doc_id"))
    regions = leaves.groupBy("region").agg(
        most_central.alias("centre"), F.count("*").alias("size")
    )
    sub_buckets = leaves.groupBy("region", "crowd").agg(most_central.alias("hub"))
    hubs = salted_join(
        sub_buckets, regions.filter("size > 1"), ["region"], "crowd", "inner"
    )
    leaves_with_hubs = salted_join(leaves, hubs, ["region", "crowd"], "doc_id", "inner")
    grouped = leaves_with_hubs.groupBy("doc_id", "n_shingles", "neighbour")
    return grouped.agg(
        *(F.max(name)["doc_id"].alias(name) for name in ("hub", "centre"))
    )


def _with_block(members: DataFrame, block_weight: int) -> DataFrame:
    """Split each hub's documents into groups and hash the groups into their centre's blocks.

    One block per small group would multiply the replication needed for multi-component regions.
    """
    n_blocks = F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT) / block_weight
    centres = members.groupBy("centre").agg(F.ceil(n_blocks).alias("blocks"))
    hubs = members.groupBy("centre", "hub").agg(
        F.ceil(n_blocks * _GROUPS_PER_BLOCK).alias("groups")
    )
    hubs = salted_join(hubs, centres, ["centre"], "hub")
    group_id = F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), "groups"))
    block_id = F.xxhash64("centre", F.pmod(group_id, "blocks")).alias("block")
    members_with_counts = salted_join(members, hubs, ["centre", "hub"], "doc_id")
    return members_with_counts.select("doc_id", "neighbour", "hub", "centre", block_id)


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each document to its block and replicate its neighbour, hub and centre there."""
    stack_expr = "stack(4, doc_id, false, neighbour, true, hub, true, centre, true)"
    assignments = members.selectExpr(
        "block", f"{stack_expr} AS (doc_id, is_guest)"
    ).dropna()
    return assignments.groupBy("block", "doc_id").agg(
        F.bool_and("is_guest").alias("is_guest")
    )


def _filter_split_regions(labelled: DataFrame) -> DataFrame:
    """Keep the rows of regions that span multiple components and multiple blocks."""
    is_split = F.expr(
        "min(component) < max(component) AND min(block) < max(block) AS divided"
    )
    split_regions = (
        labelled.groupBy("region").agg(is_split).filter("divided").drop("divided")
    )
    return salted_join(labelled, split_regions, ["region"], "doc_id", "inner")


def _find_unresolved_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the candidates that could still link to another component.

    Only shingles that occur in multiple components can be in such a pair's intersection. All other
    shingles of either document only add to the union, giving an exact upper bound on the Jaccard
    similarity. `is_inside` flags the candidates in their region's largest component.
    """
    doc_shingles = (
        shingle_sets.withColumn("size", F.size("shingles"))
        .join(candidates.select("doc_id", "component").distinct(), "doc_id")
        .selectExpr("doc_id", "component", "size", "explode(shingles) AS shingle")
    )
    spans_components = F.expr("min(component) < max(component) AS crosses")
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(spans_components)
        .filter("crosses")
        .drop("crosses")
    )
    shared_doc_shingles = salted_join(
        doc_shingles, shared_shingles, ["shingle"], "doc_id", "inner"
    )
    shared_counts = shared_doc_shingles.groupBy("doc_id", "size").agg(
        F.count("*").alias("usable")
    )
    candidate_stats = checkpoint(candidates.join(shared_counts, "doc_id"))

    component_stats = candidate_stats.groupBy("region", "component").agg(
        F.count("*").alias("members"), F.expr("min(size - usable) AS unusable")
    )
    region_stats = component_stats.groupBy("region").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"),
        F.min("unusable").alias("unusable"),
    )
    min_union_size = F.col("size") + F.col("unusable")
    return checkpoint(
        salted_join(candidate_stats, region_stats, ["region"], "doc_id")
        .filter(
            F.col("usable") * threshold.denominator
            >= min_union_size * threshold.numerator
        )
        .selectExpr("region", "block", "doc_id", "component = largest AS is_inside")
    )


def _assign_expanded_blocks(
    unresolved: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Assign blocks to cover every pair in a region that differs in both block and component."""
    blocks = unresolved.groupBy("region", "block").agg(
        F.bool_or("is_inside").alias("has_inside")
    )
    probe_docs = unresolved.filter("NOT is_inside").selectExpr(
        "region", "doc_id", "block AS own"
    )
    doc_block_pairs = salted_join(probe_docs, blocks, ["region"], "doc_id", "inner")
    # Pairs within a block were already compared, and two probe documents need only share one block.
    probes = checkpoint(
        doc_block_pairs.filter("block > own OR (block < own AND has_inside)")
    )
    members = unresolved.join(
        probes.select("region", "block").distinct(), ["region", "block"]
    )
    replicas = probes.selectExpr("block", "doc_id", "true AS is_guest")
    return (
        members.selectExpr("block", "doc_id", "false AS is_guest")
        .union(replicas)
        .distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))
