"""Test the pipeline end to end on synthetic documents that exercise every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table
from tests.rows import column
from wattledger.runtime.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    first_text, second_text, third_text = (random_text(seed, 200) for seed in range(3))
    rows = [
        (1, first_text, "en", "a"),
        (2, first_text.replace(" ", "  "), "en", "a"),
        (3, second_text, None, None),
        (3, second_text, None, None),
        (4, f"{second_text} more", "en", "a"),
        (5, third_text, "en", "b"),
        *((10 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = table(spark, rows, SCHEMA)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, [], SCHEMA).dtypes
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage[name] = sorted(column(docs, "doc_id"))
    assert ids_by_stage == {
        "quality_rules": [1, 2, 3, 3, 4, 5],
        "exact_dedup": [2, 3, 4, 5],
        "near_dedup": [2, 3, 5],
        "source_mix": [2, 2, 3, 5, 5],
        "sentencepiece": [2, 2, 3, 5, 5],
    }
    assert Counter(column(docs, "decoded")) == {
        rows[1][1]: 2,
        second_text: 1,
        third_text: 2,
    }


def test_returns_no_rows_when_all_documents_are_rejected(spark, tmp_path):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
