"""Inter-region transfers: current flows, consumption-based facility CO2 and interconnections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import null_if_incomplete
from wattledger.operators.components import connected_components
from wattledger.operators.facility import CO2, aggregate_facility_daily
from wattledger.operators.joins import salted_join
from wattledger.operators.revisions import latest_revision
from wattledger.operators.staging import stage_transfers

CONSUMPTION_INTENSITY_COLUMN = "consumption_co2_kg_per_mwh"

_NODE_KEY = ["region", "hour_utc"]


def get_current_flows(transfers: DataFrame) -> DataFrame:
    """Return the current positive transfers between distinct regions from a raw log.

    Revisions are deduplicated before filtering, so a transfer corrected to zero is excluded.
    """
    staged = stage_transfers(transfers)
    current = latest_revision(staged, ["from_region", "to_region", "hour_utc"])
    return current.filter("transfer_mwh > 0 AND NOT from_region <=> to_region")


def aggregate_facility_consumption_daily(
    facility_hourly: DataFrame, intensities: DataFrame
) -> DataFrame:
    """Aggregate consumption-based and production-based CO2 per facility and day.

    The consumption-based total is null unless every reading of the day has a traced intensity.
    """
    with_intensity = facility_hourly.join(
        intensities.select(*_NODE_KEY, CONSUMPTION_INTENSITY_COLUMN), _NODE_KEY, "left"
    )
    consumption_co2 = F.sum(F.col("load_mwh") * F.col(CONSUMPTION_INTENSITY_COLUMN))
    return aggregate_facility_daily(
        with_intensity,
        F.count(CONSUMPTION_INTENSITY_COLUMN).alias("traced_hours"),
        null_if_incomplete(CONSUMPTION_INTENSITY_COLUMN, consumption_co2).alias(
            "consumption_co2_kg"
        ),
    ).select(
        "facility_id",
        "region",
        "date_utc",
        "observed_hours",
        "traced_hours",
        "load_mwh",
        CO2,
        "consumption_co2_kg",
    )


def find_interconnections(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Group the given regions into systems, the connected components of the transfer graph.

    A correction can propagate through imports only within its system. The system ID is its
    smallest region name; an isolated region forms its own system.
    """
    edges = flows.select("from_region", "to_region").distinct()
    for endpoint in ("from_region", "to_region"):
        edges = edges.join(
            regions.selectExpr(f"region AS {endpoint}"), endpoint, "left_semi"
        )
    components = connected_components(edges, "from_region", "to_region")
    members = regions.join(components, F.expr("region = node"), "left").selectExpr(
        "region", "coalesce(component, region) AS system_id"
    )
    system_sizes = members.groupBy("system_id").agg(
        F.count("*").alias("system_regions")
    )
    with_sizes = salted_join(members, system_sizes, ["system_id"], "region", "inner")
    return with_sizes.select("region", "system_id", "system_regions")
