"""Tests that each built-in query with a reference SQL statement returns the same rows as that SQL."""

import inspect
import pkgutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    to_tuples,
)
from wattledger import queries
from wattledger.queries.builds import delivery_quality_history
from wattledger.queries.statements import load_statements

SQL_STATEMENTS = load_statements()
QUERY_FUNCTIONS = {
    name: function
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name and name in SQL_STATEMENTS
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dir = str(data_root / "sf0.01")
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path and "comparisons" in item.fixturenames
    ]

    def compare(name):
        assert_matches_sql(
            QUERY_FUNCTIONS[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_quality_history_has_baseline_and_one_run_per_loaded_batch(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    history = delivery_quality_history(spark, data_dir).collect()
    suite_queries = (
        SQL_STATEMENTS[f"check_suite_{name}"] for name in ("inputs", "grid", "facility")
    )
    baseline_rows = [
        row
        for sql in suite_queries
        for row in to_tuples(run_duckdb_query(sql, data_dir))
    ]
    assert_same_rows([row[2:7] for row in history if row.run_no == 0], baseline_rows)

    batch_statuses = sorted(
        to_tuples(run_duckdb_query(SQL_STATEMENTS["delivery_verdicts"], data_dir))
    )
    runs = enumerate(
        [None, *(batch_id for batch_id, is_loaded in batch_statuses if is_loaded)]
    )
    assert Counter(row[:2] for row in history) == dict.fromkeys(runs, 81)
    failure_counts = {(row.run_no, *row[2:5]): row.failures for row in history}
    for row in history:
        previous = failure_counts.get((row.run_no - 1, *row[2:5]))
        assert row.failures_change == (
            None if previous is None else row.failures - previous
        )
