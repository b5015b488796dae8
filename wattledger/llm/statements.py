"""Reference SQL (DuckDB dialect) that defines the expected results of some queries for testing.

Where SQL cannot express an operator's full output, the statement returns only the leading columns.
"""

from __future__ import annotations

from pathlib import Path


def _read_sql(name: str) -> str:
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


ARCHIVED_PAGES_SQL = _read_sql("archived_pages")
EXACT_DUPLICATES_SQL = _read_sql("exact_duplicates")
MIX_TARGETS_SQL = _read_sql("mix_targets")
NEAR_DUPLICATES_SQL = _read_sql("near_duplicates")
QUALITY_VERDICTS_SQL = _read_sql("quality_verdicts")
UNIGRAM_SCORES_SQL = _read_sql("unigram_scores")
URL_RULES_SQL = _read_sql("url_rules")
