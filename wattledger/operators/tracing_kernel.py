"""Per-task flow tracing solver for whole connected components. See `tracing` for the equations."""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A region has converged once at most this fraction of its supply is yet to be traced to generation.
_CONVERGENCE_TOLERANCE = 1e-15
_MAX_ITERATIONS = 500


def trace_systems(supplies: pa.Table) -> pa.Table:
    """Return one row per generating region-hour from generation (`kg` set) and imports (null)."""
    is_generation = pc.is_valid(supplies["kg"])
    generation = supplies.filter(is_generation)
    imports = supplies.filter(pc.invert(is_generation))
    receiver_idx, sender_idx = (
        pc.index_in(
            _build_node_keys(imports, column), _build_node_keys(generation, "region")
        )
        .fill_null(-1)
        .to_numpy()
        for column in ("region", "sender")
    )
    transfer_mwh = imports["mwh"].to_numpy()
    is_traced = (receiver_idx >= 0) & (sender_idx >= 0)
    is_untraced = (receiver_idx >= 0) & (sender_idx < 0)
    traced_mwh, untraced_mwh = (
        np.bincount(
            receiver_idx[mask], transfer_mwh[mask], minlength=len(generation)
        ).astype(float)
        for mask in (is_traced, is_untraced)
    )
    local_totals = generation["kg"].to_numpy(), generation["mwh"].to_numpy()
    intensities = solve_intensities(
        *local_totals,
        receiver_idx[is_traced],
        sender_idx[is_traced],
        transfer_mwh[is_traced],
    )
    return (
        generation.select(["region", "hour_utc", "production_co2_kg_per_mwh"])
        .append_column("traced_import_mwh", pa.array(traced_mwh))
        .append_column("untraced_import_mwh", pa.array(untraced_mwh))
        .append_column("consumption_co2_kg_per_mwh", pa.array(intensities))
    )


def solve_intensities(
    co2_kg: np.ndarray,
    local_mwh: np.ndarray,
    receiver_idx: np.ndarray,
    sender_idx: np.ndarray,
    transfer_mwh: np.ndarray,
) -> np.ndarray:
    """Solve for each region's intensity from local CO2, local MWh and inter-region transfers.

    Jacobi iteration resolves all regions except those supplied by cycles with little generation
    of their own. The rest are solved directly, so the iteration limit suffices for any input.
    """

    def sum_weighted_imports(weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            receiver_idx, transfer_mwh * weights[sender_idx], minlength=len(co2_kg)
        )

    intensities, residual_share = np.zeros(len(co2_kg)), np.ones(len(co2_kg))
    supply_mwh = local_mwh + sum_weighted_imports(residual_share)
    for _ in range(_MAX_ITERATIONS):
        intensities, residual_share = (
            co2_kg + sum_weighted_imports(intensities)
        ) / supply_mwh, sum_weighted_imports(residual_share) / supply_mwh
        if not (
            unconverged := (residual_share > _CONVERGENCE_TOLERANCE)
            & np.isfinite(intensities)
        ).any():
            return intensities

    # For the remaining regions, treat imports from converged regions as local generation.
    co2_kg, local_mwh = co2_kg + sum_weighted_imports(
        np.where(unconverged, 0, intensities)
    ), local_mwh + sum_weighted_imports(~unconverged)
    inflows_by_region = {region: {} for region in np.flatnonzero(unconverged).tolist()}
    for edge in np.flatnonzero(unconverged[receiver_idx] & unconverged[sender_idx]):
        inflows_by_region[receiver_idx[edge]][sender_idx[edge]] = transfer_mwh[edge]
    for region, inflows in reversed(
        _eliminate_regions(co2_kg, local_mwh, inflows_by_region)
    ):
        imported_kg = sum(mwh * intensities[sender] for sender, mwh in inflows.items())
        intensities[region] = (co2_kg[region] + imported_kg) / (
            local_mwh[region] + sum(inflows.values())
        )
    return intensities


def _eliminate_regions(
    co2_kg: np.ndarray,
    local_mwh: np.ndarray,
    inflows_by_region: dict[int, dict[int, float]],
) -> list[tuple[int, dict[int, float]]]:
    """Eliminate each region in turn, allocating its supply proportionally to its receivers.

    Uses subtraction-free sparse Gaussian elimination to keep precision in nearly closed cycles,
    least connected region first. Returns (region, remaining inflows) pairs in elimination order.
    """
    receivers = defaultdict(set)
    for region, inflows in inflows_by_region.items():
        for sender in inflows:
            receivers[sender].add(region)

    def estimate_fill_in(region: int) -> int:
        return len(inflows_by_region[region]) * len(receivers[region])

    heap = [(estimate_fill_in(region), region) for region in inflows_by_region]
    eliminated = []
    heapify(heap)
    while heap:
        queued_fill_in, region = heappop(heap)
        if estimate_fill_in(region) > queued_fill_in:
            heappush(heap, (estimate_fill_in(region), region))
            continue
        inflows = inflows_by_region.pop(region)
        supply_mwh = local_mwh[region] + sum(inflows.values())
        for receiver in receivers.pop(region):
            share = inflows_by_region[receiver].pop(region) / supply_mwh
            co2_kg[receiver] += share * co2_kg[region]
            local_mwh[receiver] += share * local_mwh[region]
            for sender in inflows.keys() - {receiver}:
                inflows_by_region[receiver][sender] = (
                    inflows_by_region[receiver].get(sender, 0) + share * inflows[sender]
                )
                receivers[sender].add(receiver)
        for sender in inflows:
            receivers[sender].remove(region)
        eliminated.append((region, inflows))
    return eliminated


def _build_node_keys(table: pa.Table, region_column: str) -> pa.Array:
    hour = table["hour_utc"].cast(pa.int64()).cast(pa.string())
    return pc.binary_join_element_wise(
        hour, table[region_column].cast(pa.string()), " "
    ).combine_chunks()
