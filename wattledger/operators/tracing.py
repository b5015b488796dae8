"""Flow tracing to compute each region's consumption-based carbon intensity.

Uses proportional sharing: a region's generation and imports mix uniformly, and its exports
propagate that mix along paths and cycles. Each hour is a linear system over all regions::

    intensity * (generation + imports) = local CO2 + sum(import * sender's intensity)

Every included region has positive generation, so the solution is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.components import connected_components
from wattledger.operators.joins import salted_join
from wattledger.operators.tracing_kernel import trace_systems
from wattledger.runtime.scratch import materialize
from wattledger.runtime.shipping import ship_package

# Small connected components are solved in batches of about this many region and transfer rows.
ROWS_PER_BATCH = 20_000

_NODE_KEY = ["region", "hour_utc"]
_RESULT_SCHEMA = (
    "region string, hour_utc timestamp_ntz, production_co2_kg_per_mwh double,"
    " traced_import_mwh double, untraced_import_mwh double, consumption_co2_kg_per_mwh double"
)


def compute_consumption_intensity(
    grid: DataFrame, flows: DataFrame, rows_per_batch: int = ROWS_PER_BATCH
) -> DataFrame:
    """Compute the consumption-based intensity and import totals per region and hour.

    Only region-hours with non-null CO2 and positive generation are included; imports from any
    other are reported as untraced. The equations are independent across hours and connected
    components, so only the rows for one hour of one component need to be in the same task.
    """
    generation = (
        grid.dropna(subset=_NODE_KEY)
        .filter("estimated_co2_kg IS NOT NULL AND generation_mwh > 0")
        .selectExpr(
            *_NODE_KEY,
            "production_co2_kg_per_mwh",
            "generation_mwh AS mwh",
            "estimated_co2_kg AS kg",
        )
    )
    imports = flows.dropna(subset=["to_region", "hour_utc"]).selectExpr(
        "to_region AS region",
        "hour_utc",
        "transfer_mwh AS mwh",
        "from_region AS sender",
    )
    supplies = materialize(generation.unionByName(imports, allowMissingColumns=True))
    components = connected_components(supplies, "region", "sender").toDF(
        "region", "system"
    )

    ship_package(grid.sparkSession)
    component_hour_hash = F.xxhash64(F.coalesce("system", "region"), "hour_utc")
    batch_key = F.pmod(
        component_hour_hash, F.lit(supplies.count() // rows_per_batch + 1)
    ).alias("bundle")
    with_components = salted_join(supplies, components, ["region"], "hour_utc")
    batches = with_components.select(*supplies.columns, batch_key).groupBy("bundle")
    return batches.applyInArrow(trace_systems, _RESULT_SCHEMA)
