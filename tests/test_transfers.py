"""Tests for import flow tracing and connected components, checked against reference solutions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.rows import at
from wattledger.catalog import GRID_FACT, GRID_REGIONS, GRID_TRANSFERS
from wattledger.operators import tracing_kernel, transfers
from wattledger.operators.tracing import ROWS_PER_BATCH, compute_consumption_intensity


def node(region, mwh, co2, hour=0):
    return {
        "region": region,
        "hour_utc": at(hour),
        "generation_mwh": mwh,
        "estimated_co2_kg": co2,
        "production_co2_kg_per_mwh": co2 / mwh if mwh and co2 is not None else None,
    }


@pytest.fixture
def flows(frame):
    def make_flows(*edges):
        rows = (
            (f"t{n}", a, b, at(hour), mwh, at(n))
            for n, (a, b, hour, mwh) in enumerate(edges)
        )
        return transfers.get_current_flows(frame(GRID_TRANSFERS, *rows))

    return make_flows


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    size=st.integers(1, 30),
    own_share=st.sampled_from([1e-6, 1.0]),
)
def test_kernel_matches_dense_solver(seed, size, own_share):
    rng = np.random.default_rng(seed)
    imports = rng.random((size, size)) * (rng.random((size, size)) < 0.15)
    np.fill_diagonal(imports, 0)
    generation = rng.uniform(0.5, 1, size) * own_share
    supply = generation + imports.sum(axis=1)
    weights = imports / supply[:, None]
    rhs = generation * rng.random(size) / supply
    co2_kg, (target, source) = rhs * supply, weights.nonzero()
    actual = tracing_kernel.solve_intensities(
        co2_kg, generation, target, source, imports[target, source]
    )
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(size) - weights, rhs), rel=1e-7
    )


@pytest.mark.parametrize("bundle_rows", [ROWS_PER_BATCH, 1])
def test_traces_imports_through_chains_and_cycles(frame, flows, bundle_rows):
    grid_df = frame(
        GRID_FACT,
        node("A", 1000, 900_000),
        node("B", 10, 0),
        node("C", 10, 1000),
        node("IDLE", 0, 0),
        node("UNKNOWN", 10, None),
        node("A", 10, 70, hour=2),
        node("A", 10, 80, hour=3),
    )
    flows_df = flows(
        ("A", "B", 0, 99),
        (" a", "b ", 0, 10),
        ("B", "C", 0, 30),
        ("B", "A", 0, 0.125),
        ("C", "A", 0, 5),
        ("C", "A", 0, 0),
        ("C", "C", 0, 5),
        ("IDLE", "C", 0, 1),
        ("UNKNOWN", "C", 0, 2),
        (None, "C", 0, 4),
        ("A", "IDLE", 0, 8),
        ("B", "A", 2, 3),
        ("B", "A", 5, 3),
    )
    balance_matrix = [[1000.125, -0.125, 0], [-10, 20, 0], [0, -30, 40]]
    a, b, c = map(float, np.linalg.solve(balance_matrix, [900_000, 0, 1000]))
    assert_same_rows(
        compute_consumption_intensity(grid_df, flows_df, bundle_rows),
        [
            ("A", at(0), 900.0, 0.125, 0.0, a),
            ("B", at(0), 0.0, 10.0, 0.0, b),
            ("C", at(0), 100.0, 30.0, 7.0, c),
            ("A", at(2), 7.0, 0.0, 3.0, 7.0),
            ("A", at(3), 8.0, 0.0, 0.0, 8.0),
        ],
    )


@pytest.mark.parametrize("exchanged", [99, 1e12])
def test_traces_cycle_with_low_local_generation(frame, flows, exchanged):
    grid_df = frame(GRID_FACT, node("A", 1, 1000), node("B", 1, 0), node("C", 1, 0))
    flows_df = flows(
        ("A", "B", 0, exchanged), ("B", "A", 0, exchanged), ("B", "C", 0, 1)
    )
    intensity_b = 1000 * exchanged / (2 * exchanged + 1)
    actual_df = compute_consumption_intensity(grid_df, flows_df).select(
        "region", "consumption_co2_kg_per_mwh"
    )
    assert_same_rows(
        actual_df,
        [("A", 1000 - intensity_b), ("B", intensity_b), ("C", intensity_b / 2)],
    )


def test_long_cycle_conserves_co2():
    size, transfer_mwh = 20_000, 1e9
    regions, co2_kg = np.arange(size), np.zeros(size)
    co2_kg[0] = size
    cycle_edges = regions, np.roll(regions, 1), np.full(size, transfer_mwh)
    actual = tracing_kernel.solve_intensities(co2_kg, np.ones(size), *cycle_edges)
    assert actual.sum() == pytest.approx(size)
    assert actual[1:] / actual[:-1] == pytest.approx(
        transfer_mwh / (transfer_mwh + 1), rel=1e-12
    )


def test_interconnections_link_only_through_listed_regions(frame, flows):
    regions_df = frame(GRID_REGIONS, *((name, None) for name in "ABCDE"))
    flows_df = flows(
        ("C", "B", 0, 1),
        ("A", "C", 1, 1),
        ("C", "X", 0, 1),
        ("X", "D", 0, 1),
        ("D", "E", 0, -1),
    )
    assert_same_rows(
        transfers.find_interconnections(flows_df, regions_df),
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1)],
    )
    assert_same_rows(
        transfers.find_interconnections(flows(), regions_df),
        [(n, n, 1) for n in "ABCDE"],
    )
