"""Round-trip tests for the archive and WARC files. All pages and records are synthetic."""

import gzip
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table
from tests.rows import column
from wattledger.llm.warc_archive import (
    archive_pages,
    archive_records,
    page_id,
    read_archive,
)
from wattledger.llm.warc_records import (
    get_header_field,
    read_warc_files,
    write_warc_files,
)

FAKE_WARC_HEADERS = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 1\r\n\r\n" * 3
)
BODIES = [
    *EDGE_CASE_TEXTS,
    *["é" * 50] * 40,
    *["x" * 99] * 2,
    *[FAKE_WARC_HEADERS] * 2,
    random_text(0, 300_000),
]
ROWS = [(7 - n, f"http://a.test/{n}", html) for n, html in enumerate(BODIES)]
ROWS += [
    ROWS[-1],
    (None, None, FAKE_WARC_HEADERS),
    (99, "http://a.test/\r\nWARC-Refers-To: 5", ""),
]


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    archive_pages(pages(spark, ROWS), archive_dir, lane_records=8)
    return archive_dir


def test_deduplicates_payloads_with_revisit_records(spark, archive):
    expected = []
    for current_id, _, html in ROWS:
        payload = (html or "").encode()
        min_id = min(
            other_id
            for other_id, _, other_html in ROWS
            if other_html == html and other_id is not None
        )
        original_id = (
            min_id if len(payload) >= 100 and current_id not in (min_id, None) else None
        )
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (current_id, record_type, original_id, sha256(payload).hexdigest(), payload)
        )
    actual_df = read_archive(spark, archive).select(
        page_id("head").alias("own"),
        get_header_field("head", "warc-type"),
        page_id("head", "WARC-Refers-To"),
        "payload_digest",
        "payload",
    )
    assert_same_rows(actual_df, expected)
    assert spark.read.parquet(f"{archive}/payloads").count() == len(
        {row[4] for row in expected}
    )


def test_round_trip_through_files_and_archive_preserves_record_bytes(
    spark, archive, tmp_path
):
    records_df = read_archive(spark, archive).select("record")
    write_warc_files(records_df, str(tmp_path / "files"), records_per_file=20)
    external_record = b"WARC/1.0\r\ncontent-length:  3\r\nWARC-Type: resource\r\n\r\n\xff\x00\xfe\r\n\r\n"
    (tmp_path / "files" / "plain.warc").write_bytes(external_record)
    (tmp_path / "files" / "members.warc.gz").write_bytes(
        gzip.compress(external_record) * 2
    )

    archive_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "second")
    )
    rebuilt_df = read_archive(spark, str(tmp_path / "second"))
    assert sorted(column(rebuilt_df, "record")) == sorted(
        [*column(records_df, "record"), *[external_record] * 3]
    )


@pytest.mark.parametrize(
    "content", [b"junk\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"]
)
def test_read_raises_on_malformed_file(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc#0"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_read_raises_on_corrupt_or_missing_payload(spark, archive, tmp_path):
    payloads_df = spark.read.parquet(f"{archive}/payloads")
    invalid_dfs = payloads_df.withColumn("payload", F.lit(b"?")), payloads_df.filter(
        "length(payload) <> 99"
    )
    for index, invalid_df in enumerate(invalid_dfs):
        invalid_df.write.parquet(f"{tmp_path}/{index}/payloads")
        spark.read.parquet(f"{archive}/heads").write.parquet(
            f"{tmp_path}/{index}/heads"
        )
        with pytest.raises(Exception, match="missing or damaged payload"):
            read_archive(spark, f"{tmp_path}/{index}").collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
