"""Staging: cast types, normalize labels and convert units. No rows are dropped or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import FACILITIES, FACILITY_LOAD, GRID_GENERATION, Table
from wattledger.functions.casts import strict_cast
from wattledger.functions.measures import kwh_to_mwh
from wattledger.functions.text import normalize_fuel, normalize_region, trim_spaces


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types. An invalid cast fails the job."""
    input_schema = df.schema
    casts = {
        field.name: strict_cast(
            field.name, input_schema[field.name].dataType, field.dataType
        )
        for field in table.schema
        if input_schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def stage_generation(generation: DataFrame) -> DataFrame:
    """Stage generation revisions with uppercase regions and lowercase fuels, both trimmed."""
    return cast_to_schema(generation, GRID_GENERATION).withColumns(
        {"region": normalize_region("region"), "fuel_type": normalize_fuel("fuel_type")}
    )


def stage_load(load: DataFrame) -> DataFrame:
    """Stage meter revisions, converting kWh to MWh. Facility IDs are not normalized."""
    converted = cast_to_schema(load, FACILITY_LOAD).withColumn(
        "load_kwh", kwh_to_mwh(F.col("load_kwh"))
    )
    return converted.withColumnRenamed("load_kwh", "load_mwh")


def stage_facilities(facilities: DataFrame) -> DataFrame:
    """Stage facility records, trimming facility and owner names and normalizing the region."""
    return cast_to_schema(facilities, FACILITIES).withColumns(
        {
            "facility_name": trim_spaces("facility_name"),
            "region": normalize_region("region"),
            "owner_name": trim_spaces("owner_name"),
        }
    )


def stage_transfers(transfers: DataFrame) -> DataFrame:
    """Stage transfer revisions, normalizing the source and destination regions."""
    return transfers.withColumns(
        {column: normalize_region(column) for column in ("from_region", "to_region")}
    )
