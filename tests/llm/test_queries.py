"""Tests for the predefined queries on sample and edge-case tables."""

import zlib
from collections import Counter
from itertools import count, cycle

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    random_text,
    table,
    tokenize_words,
)
from wattledger.llm import queries, statements


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {
        row.doc_id: row
        for row in spark.read.parquet(f"{folder}/documents.parquet").collect()
    }


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Write synthetic tables with edge-case texts and URLs, duplicates and skewed source sizes."""
    long_text = random_text(0, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text.upper(),
        f"{long_text} more",
        "a line\r\n\n" * 60,
        "ä" * 50,
    ] * 2
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://borg/",
        ),
        *(
            "HTTP://A.Example.ORG/en/19?x#y",
            "http://example.org/EN/1",
            "ftp://Ä.com/fr/",
        ),
        *(
            "http://notexample.org/es/",
            "http://a.com:80/de/",
            "http://a.com?to=http://b.org/",
        ),
    ]
    sources = cycle([None, "", "B", "a", "ä", "😀", "\uffff"])
    documents = zip(count(-3), texts, sources, sources)
    pages = zip(count(-3), cycle(urls), texts)

    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows, schema in (
        (
            "documents",
            documents,
            "doc_id long, text string, lang string, source string",
        ),
        ("pages", pages, "page_id long, url string, html string"),
    ):
        table(spark, rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["folder", "odd_folder"])
@pytest.mark.parametrize(
    ("query", "sql", "unstated"),
    [
        pytest.param(
            queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL, "", id="exact"
        ),
        pytest.param(
            queries.near_duplicates, statements.NEAR_DUPLICATES_SQL, "", id="near"
        ),
        pytest.param(
            queries.quality_verdicts, statements.QUALITY_VERDICTS_SQL, "", id="quality"
        ),
        pytest.param(
            queries.archived_pages,
            statements.ARCHIVED_PAGES_SQL,
            "record_bytes",
            id="warc",
        ),
        pytest.param(
            queries.source_mix, statements.MIX_TARGETS_SQL, "taken copies", id="mix"
        ),
        pytest.param(
            queries.url_verdicts,
            statements.URL_RULES_SQL,
            "verdict trust distrust",
            id="urls",
        ),
        pytest.param(
            queries.language_model_scores,
            statements.UNIGRAM_SCORES_SQL,
            "score perplexity",
            id="model",
        ),
    ],
)
def test_queries_match_reference_sql(spark, request, tables, query, sql, unstated):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
            connection.register(
                name,
                arrow_table.drop_columns(
                    list({*CONFLICTING_COLUMN_NAMES} & {*arrow_table.column_names})
                ),
            )
        expected = pa.table(connection.sql(sql))
    actual = query(spark, data_dir).drop(*unstated.split()).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def test_quality_rules_agree_with_labels_above_min_word_count(spark, folder):
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    verdicts = (
        queries.quality_verdicts(spark, folder).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept and row.base_failed for row in verdicts)
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in verdicts if row.n_words >= 50
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_license_detection_matches_documents_with_notices(spark, folder, docs):
    notices = queries.license_notices(spark, folder).collect()
    assert {row.doc_id for row in notices} == docs.keys()
    phrases = (
        "Licensed under",
        "licensed under",
        "Released under",
        "All rights reserved",
    )
    expected = {
        doc_id
        for doc_id, row in docs.items()
        if any(phrase in row.text for phrase in phrases)
    }
    assert {row.doc_id for row in notices if row.license} == expected


def test_model_trains_on_90_percent_and_beats_unigram_baseline_on_holdout(
    spark, folder, docs
):
    scored_rows = queries.language_model_scores(spark, folder).collect()
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    train_tokens = sum(
        len(tokenize_words(docs[doc_id].text)) + 1
        for doc_id in docs.keys() - held_out_ids
    )
    assert {row.train_tokens for row in scored_rows} == {train_tokens}
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_hilbert_shards_returns_metadata_for_every_document(spark, folder, docs):
    assignments = queries.hilbert_shards(spark, folder).collect()
    encoded_texts = ((doc_id, row.text.encode()) for doc_id, row in docs.items())
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_texts
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    assert {row.shard for row in assignments} == set(range(24))


def test_source_mix_is_within_half_a_document_of_each_target(spark, folder, docs):
    mix = queries.source_mix(spark, folder).collect()
    targets = {docs[row.doc_id].source: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in mix))
    for source, target in targets.items():
        source_rows = [row for row in mix if docs[row.doc_id].source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.url_verdicts, "pages"),
        (queries.archived_pages, "pages"),
        (queries.piece_digests, "documents"),
    ],
)
def test_returns_one_result_per_input_row(spark, folder, query, table):
    input_df = spark.read.parquet(f"{folder}/{table}.parquet")
    assert_same_rows(
        [row[:1] for row in query(spark, folder).collect()],
        input_df.select(input_df[0]),
    )
