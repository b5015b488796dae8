"""Convert raw documents to token IDs: filter, deduplicate (exact and near), mix and tokenize.

Each stage takes (spark, docs, sf_dir). All but the last return rows of `docs` with the same schema.
Null and empty texts fail the quality rules. Other nulls, and any extra columns, pass through to
the last stage. Duplicate rows are reduced to one, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm import mixing, quality_rules
from wattledger.llm.exact_dedup import drop_exact_duplicates
from wattledger.llm.near_dedup import drop_near_duplicates
from wattledger.llm.pieces import encode_documents
from wattledger.llm.queries import MIX_BUDGET, plan_standard_mix
from wattledger.runtime.scratch import materialize, workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass every quality rule."""
    return quality_rules.drop_low_quality_documents(
        docs, quality_rules.fit_cascade(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document zero, one or two times."""
    return mixing.apply_mix(
        docs, plan_standard_mix(mixing.compute_document_sizes(docs)), MIX_BUDGET
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `token_ids`, `n_tokens` and the `decoded` text."""
    return encode_documents(docs, with_decoded=True)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing to Parquet in shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
