"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger import catalog

INPUT_TABLES = (
    catalog.GRID_GENERATION,
    catalog.FACILITY_LOAD,
    catalog.FACILITIES,
    catalog.FUEL_FACTORS,
    catalog.GENERATION_BATCHES,
    catalog.LOAD_BATCHES,
    catalog.FACILITY_BATCHES,
    catalog.FACILITY_STATES,
    catalog.FACTOR_VERSIONS,
    catalog.GRID_REGIONS,
    catalog.GRID_TRANSFERS,
    catalog.METER_CSV_LINES,
)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    for row, other in zip(left, right, strict=False):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(left) == len(
        right
    ), f"{len(left)} rows, where {len(right)} were expected"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    row_tuples = (
        to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else map(tuple, rows)
    )
    return sorted(row_tuples, key=sort_key)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
