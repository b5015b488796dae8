"""Queries that run each operator on a full table in an input folder, using standard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import mixing, sharding, warc_archive
from wattledger.llm.columns import null_to_empty
from wattledger.llm.exact_dedup import find_exact_duplicates
from wattledger.llm.license_scan import scan_licenses
from wattledger.llm.lm_scoring import score_texts
from wattledger.llm.near_dedup import SimilarityConfig, find_near_duplicates
from wattledger.llm.ngram_model import train_model
from wattledger.llm.pieces import encode_documents
from wattledger.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_SHORT,
    fit_cascade,
    evaluate_quality,
)
from wattledger.llm.url_filter import ALLOW, BLOCK, classify_pages
from wattledger.llm.warc_records import get_header_field
from wattledger.runtime.scratch import materialize, create_temp_folder

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation."""
    return classify_pages(_read_table(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        _read_table(spark, folder, "documents"), SimilarityConfig(3, 0.85)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to retain per group."""
    return find_exact_duplicates(_read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, rebuild their WARC records and return each record's metadata."""
    location = create_temp_folder(spark, "archive").location
    warc_archive.archive_pages(_read_table(spark, folder, "pages"), location)
    return warc_archive.read_archive(spark, location).select(
        warc_archive.page_id("head").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        get_header_field("head", "WARC-Type").alias("record_type"),
        warc_archive.page_id("head", "WARC-Refers-To").alias("refers_to"),
        F.length("record").cast("long").alias("record_bytes"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return basic metrics per document, whether it is short or repetitive, and if it is kept."""
    docs = _read_table(spark, folder, "documents")
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(docs, fit_cascade(docs), metric_names)
    base_failed = TOO_SHORT.rejects(evaluated_df) | REPEATED_PHRASES.rejects(
        evaluated_df
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each license match with its coverage and span, or nulls if a document has none."""
    scanned_df = scan_licenses(_read_table(spark, folder, "documents"))
    return scanned_df.select("doc_id", F.inline_outer("matches"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on a 90% split, chosen by ID hash."""
    docs = _read_table(spark, folder, "documents")
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 10 = 0, true)")
    model = train_model(docs.filter(~held_out))
    return score_texts(docs, model, trained_on=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def hilbert_shards(spark: SparkSession, folder: str, num_shards: int = 24) -> DataFrame:
    """Assign documents to shards balanced by row count, clustered by language, source and size."""
    metadata_df = _read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        sharding.stored_size("text").alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        materialize(metadata_df), ["lang", "source", "size"], num_shards
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(
        _read_table(spark, folder, "documents"), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    doc_sizes = mixing.compute_document_sizes(_read_table(spark, folder, "documents"))
    return mixing.mix_report(doc_sizes, plan_standard_mix(doc_sizes), MIX_BUDGET)


def plan_standard_mix(doc_sizes: DataFrame) -> mixing.MixPlan:
    """Plan a mix with round-robin source weights 5, 2 and 1, a 150% budget and up to two passes."""
    weights = mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(doc_sizes, weights, [MIX_BUDGET], MAX_PASSES)


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")
