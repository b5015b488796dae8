"""Tests for source dataset metadata and relation lineage."""

from dataclasses import asdict, replace

import pytest

from tests.comparison import assert_same_rows
from tests.rows import DATASET_METADATA, FACTORS, at
from wattledger import catalog
from wattledger.plans.provenance import land_datasets, get_relation_provenance


@pytest.mark.parametrize("field", asdict(DATASET_METADATA))
@pytest.mark.parametrize("blank", [None, "", " \t"])
def test_dataset_metadata_requires_all_fields(field, blank):
    with pytest.raises(ValueError, match=f"lacks its {field}$"):
        replace(DATASET_METADATA, **{field: blank})


def test_provenance_lists_upstream_sources_for_each_relation(frame, warehouse):
    generation_rows = [
        (reading_id, "R", hour, "coal", 1.0, None)
        for reading_id, hour in zip("abc", (at(1), at(30), None))
    ]
    illustrative_metadata = replace(
        DATASET_METADATA, data_kind="illustrative", attribution=" as  given "
    )
    datasets = {
        catalog.GRID_GENERATION: (
            DATASET_METADATA,
            frame(catalog.GRID_GENERATION, *generation_rows),
        ),
        catalog.FUEL_FACTORS: (
            illustrative_metadata,
            frame(catalog.FUEL_FACTORS, *FACTORS),
        ),
        catalog.FACILITY_LOAD: (DATASET_METADATA, frame(catalog.FACILITY_LOAD)),
    }
    for _ in range(2):
        land_datasets(warehouse, datasets)

    relations = (catalog.GRID_FACT, catalog.LATEST_LOAD, catalog.DIM_FACILITIES)
    provenance_df = get_relation_provenance(warehouse.latest(), relations)
    assert_same_rows(
        provenance_df.select(
            "relation", "source_table", "attribution", *provenance_df.columns[-4:]
        ),
        [
            (
                "grid_intensity_hourly",
                "grid_generation",
                "Example",
                3,
                at(1),
                at(30),
                False,
            ),
            (
                "grid_intensity_hourly",
                "fuel_factors",
                " as  given ",
                3,
                None,
                None,
                False,
            ),
            ("latest_load", "facility_load", "Example", 0, None, None, True),
            ("dim_facilities", "facilities", None, 0, None, None, False),
        ],
    )
