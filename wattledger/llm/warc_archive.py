"""A content-addressed web archive with separate tables for raw headers and deduplicated payloads.

`heads/` stores each record's header and the SHA-256 digest of its payload; `payloads/` stores the
bytes for each digest. A join reconstructs the records. Digests are verified twice: payloads with
the same digest are compared byte for byte on write, and each payload is rehashed on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.llm.columns import null_to_empty
from wattledger.llm.warc_records import RECORD_END, get_header_field, build_page_header
from wattledger.operators.joins import salted_join, sparse_semi_join
from wattledger.runtime.scratch import Materializer, workspace

# Approximate number of records per salt bucket (`lane`) when joining to a shared payload.
RECORDS_PER_SALT_BUCKET = 5000

_PAGE_ID_PREFIX = "<urn:wattledger:page:"
_HEADERS_SCHEMA = "head binary, digest string, has_payload boolean, lane long"
_PAYLOADS_SCHEMA = "digest string, payload binary, lanes long"


def archive_pages(
    pages: DataFrame,
    location: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    lane_records: int = RECORDS_PER_SALT_BUCKET,
) -> None:
    """Write a new archive with a record for each row of `page_id`, `url` and `html`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest
    ID becomes a response record and the others become revisit records that refer to it. Null HTML
    is an empty payload. A page with a null ID is always a response, and duplicate rows produce
    identical records.
    """
    payload = null_to_empty("html").cast("binary").alias("payload")
    hashed_df = _with_digest(
        pages.select(F.col("page_id").alias("record_key"), "url", payload)
    )
    with workspace(pages.sparkSession) as materializer:
        index_df = _build_record_index(
            hashed_df.withColumn("length", F.length("payload")), materializer
        )
        record_key = F.col("record_key")
        first_key = F.col("first_key")
        length = F.col("length")
        refers_to = F.when(
            (length >= min_revisit_bytes) & (first_key < record_key),
            _page_record_id(first_key),
        )
        url, digest = F.col("url"), F.col("digest")
        header = build_page_header(
            _page_record_id(record_key), url, date, digest, length, refers_to
        )
        headers = index_df.withColumns(
            {"head": header, "has_payload": refers_to.isNull()}
        )
        _write(headers, hashed_df, location, lane_records, materializer)


def archive_records(
    records: DataFrame, location: str, lane_records: int = RECORDS_PER_SALT_BUCKET
) -> None:
    """Write records from `read_warc_files` to a new archive, preserving them byte for byte."""
    hashed_df = _with_digest(records.select("record_key", "head", "payload"))
    with workspace(records.sparkSession) as materializer:
        headers = _build_record_index(hashed_df, materializer).withColumn(
            "has_payload", F.lit(True)
        )
        _write(headers, hashed_df, location, lane_records, materializer)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Reconstruct each original `record`, along with its `head`, `payload` and `payload_digest`.

    A revisit record contains no payload, but its `payload` column holds the one it refers to. The
    job fails if a payload is missing or does not match its digest.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{location}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{location}/payloads")
    salted_payloads = payloads.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), "digest")
    )
    verified_payload = F.when(
        F.sha2("payload", 256) == F.col("digest"), F.col("payload")
    )
    joined_df = headers.join(salted_payloads, ["digest", "lane"], "left")
    joined_df = joined_df.withColumn(
        "payload", verified_payload.otherwise(integrity_error)
    )

    body = F.when(F.col("has_payload"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("head", body, F.lit(RECORD_END)).alias("record")
    return joined_df.select(
        record, "head", "payload", F.col("digest").alias("payload_digest")
    )


def page_id(header: Column | str, field: str = "WARC-Record-ID") -> Column:
    """Extract the page ID from a header field written by `archive_pages`, or null if absent."""
    return F.regexp_substr(get_header_field(header, field), F.lit(r"-?\d+")).cast(
        "long"
    )


def _page_record_id(id_col: Column) -> Column:
    return F.concat_ws("", F.lit(_PAGE_ID_PREFIX), id_col, F.lit(">"))


def _with_digest(records: DataFrame) -> DataFrame:
    return records.withColumn("digest", F.sha2("payload", 256))


def _build_record_index(hashed_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Drop the payloads and add `uses` and `first_key` for records that share a payload."""
    index_df = materializer(hashed_df.drop("payload"))
    digest_stats = index_df.groupBy("digest").agg(
        F.count("*").alias("uses"), F.min("record_key").alias("first_key")
    )
    return materializer(
        salted_join(
            index_df,
            materializer(digest_stats.filter("uses > 1")),
            ["digest"],
            "record_key",
        )
    )


def _write(
    headers: DataFrame,
    hashed_df: DataFrame,
    location: str,
    lane_records: int,
    materializer: Materializer,
) -> None:
    """Write the payloads before the headers, so that an incomplete archive cannot be read.

    Shared payloads are selected by record rather than by digest alone, which would be a hot key.
    """
    join_keys = ["record_key", "digest"]
    headers = headers.withColumn(
        "lanes", F.ceil(F.coalesce("uses", F.lit(1)) / lane_records)
    )
    headers, hashed_df = (
        df.withColumn("record_key", F.xxhash64("record_key"))
        for df in (headers, hashed_df)
    )
    shared_keys = materializer(
        headers.filter("uses > 1").select(*join_keys, "lanes").distinct()
    )

    unique_payloads = hashed_df.join(shared_keys, join_keys, "left_anti").select(
        "digest", "payload"
    )
    shared_payloads = (
        sparse_semi_join(hashed_df, shared_keys, join_keys)
        .select("digest", "payload")
        .distinct()
        .join(shared_keys.select("digest", "lanes").distinct(), "digest")
        .withColumn("variants", F.count("*").over(Window.partitionBy("digest")))
        .filter(
            "assert_true(variants = 1, 'different payloads have the digest ' || digest) IS NULL"
        )
    )
    payloads = unique_payloads.selectExpr("*", "1L AS lanes").unionByName(
        shared_payloads.drop("variants")
    )
    payloads.write.parquet(f"{location}/payloads", compression="zstd")

    salt = F.pmod("record_key", "lanes").alias("lane")
    headers.select("head", "digest", "has_payload", salt).write.parquet(
        f"{location}/heads", compression="zstd"
    )
