"""Data dictionary defining the schema and grain of every input and published relation.

Each column name has the same type and meaning in every table. Timestamps are timezone-naive and
represent UTC, energy is per one-hour interval, and CO2 is direct emissions in kg (not CO2e).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_COUNT = LongType()
_TIME = TimestampNTZType()
_DATE = DateType()
_FLAG = BooleanType()

COLUMNS: dict[str, tuple[DataType, str]] = {
    # Readings
    "reading_id": (_TEXT, "ID of one revision. A correction has an ID of its own."),
    "batch_id": (
        _COUNT,
        "The delivery that brought the row. Lower numbers come first.",
    ),
    "hour_utc": (_TIME, "Start of the one-hour interval."),
    "date_utc": (_DATE, "UTC calendar day."),
    "ingested_at": (
        _TIME,
        "When the reading arrived; for a total, its latest arrival.",
    ),
    "region": (_TEXT, "Grid region."),
    "time_zone": (_TEXT, "IANA time zone name."),
    "fuel_type": (_TEXT, "Fuel or technology that generated the energy."),
    "generation_mwh": (_NUMBER, "Energy generated, in MWh."),
    "load_kwh": (_NUMBER, "Energy used, in kWh as metered."),
    "load_mwh": (_NUMBER, "Energy used, in MWh."),
    "from_region": (_TEXT, "Region that sent the energy."),
    "to_region": (_TEXT, "Region that received the energy."),
    "transfer_mwh": (_NUMBER, "Energy sent in this direction, in MWh."),
    # Facilities and versions
    "facility_id": (_TEXT, "ID of the facility, compared as exact text."),
    "facility_name": (_TEXT, "Name of the facility. Not unique."),
    "owner_name": (_TEXT, "Organisation that holds the facility."),
    "updated_at": (_TIME, "When the source last changed the record."),
    "observed_at": (_TIME, "When this copy of the register was read."),
    "version_no": (
        _COUNT,
        "Number of the version. A higher number supersedes a lower one.",
    ),
    "scd_id": (_TEXT, "Stable key of the facility and version."),
    "valid_from": (_TIME, "When the version took effect, inclusive."),
    "valid_to": (_TIME, "When the version ended, exclusive. Null while it is open."),
    # Emissions
    "co2_kg_per_mwh": (_NUMBER, "Emission factor: kg of direct CO2 per MWh generated."),
    "is_carbon_free": (_FLAG, "Whether the fuel counts towards the carbon-free share."),
    "grid_hour_id": (_TEXT, "Stable key of the region and hour."),
    "facility_hour_id": (_TEXT, "Stable key of the facility and hour."),
    "fuel_count": (_COUNT, "Fuels that reported in the hour."),
    "estimated_co2_kg": (
        _NUMBER,
        "Generation times factor. Null for an hour with unlisted fuel.",
    ),
    "carbon_free_generation_mwh": (
        _NUMBER,
        "Energy generated from carbon-free fuels, in MWh.",
    ),
    "production_co2_kg_per_mwh": (
        _NUMBER,
        "CO2 per MWh generated in the region, imports aside.",
    ),
    "carbon_free_share": (
        _NUMBER,
        "Carbon-free part of the region's generation, from 0 to 1.",
    ),
    "refreshed_by_batch": (_COUNT, "The last delivery that touched the hour."),
    "estimated_production_proxy_co2_kg": (
        _NUMBER,
        "Load times production intensity: a proxy, not a Scope 2 inventory. A total is null "
        "unless every hour in it has an intensity.",
    ),
    "observed_hours": (_COUNT, "Hours that have a row."),
    "matched_grid_hours": (_COUNT, "Observed hours that have a grid intensity."),
    "load_weighted_co2_kg_per_mwh": (
        _NUMBER,
        "The day's CO2 divided by the day's load.",
    ),
    "load_weighted_carbon_free_share": (
        _NUMBER,
        "Hourly carbon-free shares, weighted by load.",
    ),
    "generation_weighted_co2_kg_per_mwh": (
        _NUMBER,
        "The day's CO2 divided by its generation.",
    ),
    # Cleaner windows
    "best_start_hour_utc": (
        _TIME,
        "Start of the window with the lowest mean intensity.",
    ),
    "best_co2_kg_per_mwh": (_NUMBER, "Mean intensity of the best window."),
    "baseline_co2_kg_per_mwh": (
        _NUMBER,
        "Mean intensity of the window at the usual start.",
    ),
    "job_energy_mwh": (_NUMBER, "Energy that the flexible job uses, in MWh."),
    "illustrative_co2_difference_kg": (
        _NUMBER,
        "The job's CO2 at the usual start minus that at the best start. Not avoided emissions.",
    ),
    # Uploads and feeds
    "line_id": (_COUNT, "ID of the uploaded line, ascending within its file."),
    "file_name": (_TEXT, "File that the row came from."),
    "line_text": (_TEXT, "The line as uploaded."),
    "local_hour": (_TIME, "Start of the interval on the local clock."),
    "dataset": (_TEXT, "Name of the published data set."),
    "release": (_TEXT, "The publisher's release of the data set."),
    "source_table": (_TEXT, "Landed table that holds the data set."),
    "data_kind": (_TEXT, "Whether the data are measured, synthetic or illustrative."),
    "source_url": (_TEXT, "Address from which the data set was obtained."),
    "license": (_TEXT, "Licence under which the data set is published."),
    "attribution": (_TEXT, "Credit that the publisher asks for."),
    "units": (_TEXT, "Units in which the publisher gives the amounts."),
    "factor_method": (_TEXT, "How the emission factors for these data were derived."),
    "geographic_scope": (_TEXT, "Area that the data set covers."),
    "outcome": (_TEXT, "What became of an uploaded reading."),
    "feed_record": (_TEXT, "The feed's record as JSON."),
    # Data quality
    "relation": (_TEXT, "Table or view that was checked."),
    "check_name": (_TEXT, "Rule that was checked."),
    "column_name": (_TEXT, "Column that was checked, or * for a rule on several."),
    "failures": (_COUNT, "Rows or keys that break the rule."),
    "passed": (_FLAG, "Whether nothing breaks the rule."),
    "run_no": (_COUNT, "Number of the build that ran the check, from 0."),
    "failures_change": (_COUNT, "Failures minus those of the check's previous run."),
    "failed_checks": (_COUNT, "How many of its table's row checks the row fails."),
    "row_count": (_COUNT, "Rows of the relation."),
    "total_mwh": (_NUMBER, "Sum of the relation's generation or load."),
    "total_co2_kg": (_NUMBER, "Sum of the relation's estimated CO2."),
    "reasons": (_TEXT, "Why the row was set aside, separated by commas."),
    "arrival_hour_utc": (_TIME, "Start of the hour in which the readings arrived."),
    "readings": (_COUNT, "Readings, revisions included."),
    "null_readings": (_COUNT, "Readings without a facility, hour or load."),
    "negative_readings": (_COUNT, "Readings with a load below zero."),
    "unknown_facility_readings": (
        _COUNT,
        "Readings of facilities that are not registered.",
    ),
    "late_readings": (
        _COUNT,
        "Readings that arrived more than a day after their hour.",
    ),
    # Forecasts
    "forecast_of": (_TEXT, "Column that was forecast."),
    "scored_hours": (_COUNT, "Held-out hours with a known value."),
    "forecast_mae": (_NUMBER, "Mean absolute error of the forecast on those hours."),
    "baseline_mae": (_NUMBER, "Mean absolute error of the baseline on those hours."),
    "error_ratio": (_NUMBER, "The forecast's error divided by the baseline's."),
    # Partition columns
    "write_id": (_TEXT, "The write that stored the row."),
    "day": (_DATE, "UTC day of the row. A filter on it skips the files of other days."),
}


@dataclass(frozen=True)
class Table:
    """A table or view definition. Stored tables are partitioned by the UTC day of `dated_by`."""

    name: str
    description: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    dated_by: str | None = None

    @property
    def schema(self) -> StructType:
        """Return the Spark schema, with each column's description as its comment."""
        return _schema(*self.columns)

    @property
    def partitioning(self) -> StructType:
        """Return the schema of the partition columns added when the table is stored."""
        return _schema("write_id", "day") if self.dated_by else _schema("write_id")


def _schema(*names: str) -> StructType:
    column_specs = ((name, *COLUMNS[name]) for name in names)
    return StructType(
        [StructField(n, dtype, metadata={"comment": c}) for n, dtype, c in column_specs]
    )


# Inputs

GRID_GENERATION = Table(
    "grid_generation",
    "Append-only log of generation revisions per region, hour and fuel.",
    ("reading_id", "region", "hour_utc", "fuel_type", "generation_mwh", "ingested_at"),
    key=("reading_id",),
    dated_by="hour_utc",
)
FACILITY_LOAD = Table(
    "facility_load",
    "Append-only log of meter revisions per facility and hour.",
    ("reading_id", "facility_id", "hour_utc", "load_kwh", "ingested_at"),
    key=("reading_id",),
    dated_by="hour_utc",
)
FACILITIES = Table(
    "facilities",
    "The facility register as it stands now.",
    ("facility_id", "facility_name", "region", "owner_name", "updated_at"),
    key=("facility_id",),
)
FUEL_FACTORS = Table(
    "fuel_factors",
    "One emission factor per fuel, for all times and regions.",
    ("fuel_type", "co2_kg_per_mwh", "is_carbon_free"),
    key=("fuel_type",),
)
FACTOR_VERSIONS = Table(
    "factor_versions",
    "Emission factors with effective dates. Each holds until the fuel's next one.",
    ("fuel_type", "valid_from", "version_no", "co2_kg_per_mwh", "is_carbon_free"),
    key=("fuel_type", "valid_from", "version_no"),
)
BACKFILLED_FACTORS = Table(
    "backfilled_factors",
    "The factors that replace the fixed ones on a backfilled date; a row of nulls if it has none.",
    (
        "date_utc",
        "fuel_type",
        "valid_from",
        "valid_to",
        "co2_kg_per_mwh",
        "is_carbon_free",
    ),
    key=("date_utc", "fuel_type", "valid_from"),
)
GRID_REGIONS = Table(
    "grid_regions",
    "The accepted regions, which are expected to report.",
    ("region", "time_zone"),
    key=("region",),
)
GRID_TRANSFERS = Table(
    "grid_transfers",
    "Append-only log of revisions of the energy sent between regions.",
    (
        "reading_id",
        "from_region",
        "to_region",
        "hour_utc",
        "transfer_mwh",
        "ingested_at",
    ),
    key=("reading_id",),
    dated_by="hour_utc",
)
GENERATION_BATCHES = Table(
    "generation_batches",
    "Delivered generation revisions that wait to be loaded. Keys may repeat.",
    (*GRID_GENERATION.columns, "batch_id"),
    key=GRID_GENERATION.key,
)
LOAD_BATCHES = Table(
    "load_batches",
    "Delivered meter revisions that wait to be loaded. Keys may repeat.",
    (*FACILITY_LOAD.columns, "batch_id"),
    key=FACILITY_LOAD.key,
)
FACILITY_BATCHES = Table(
    "facility_batches",
    "Delivered facility records that wait to be loaded. Keys may repeat.",
    (*FACILITIES.columns, "batch_id"),
    key=FACILITIES.key,
)
FACILITY_STATES = Table(
    "facility_states",
    "Whole copies of the register, as read at earlier times.",
    (*FACILITIES.columns, "observed_at"),
    key=("facility_id", "observed_at"),
)
METER_CSV_LINES = Table(
    "meter_csv_lines",
    "Uploaded meter files in local time, one unparsed line per row.",
    ("line_id", "file_name", "line_text"),
    key=("line_id",),
)

# Staging and intermediate relations

STAGE_GENERATION = Table(
    "stage_generation",
    "Generation revisions with clean region and fuel labels.",
    GRID_GENERATION.columns,
    key=GRID_GENERATION.key,
)
STAGE_FACILITY_LOAD = Table(
    "stage_facility_load",
    "Meter revisions in MWh.",
    ("reading_id", "facility_id", "hour_utc", "load_mwh", "ingested_at"),
    key=FACILITY_LOAD.key,
)
STAGE_FACILITIES = Table(
    "stage_facilities",
    "The register with clean names, owners and regions.",
    FACILITIES.columns,
    key=FACILITIES.key,
)
LATEST_GENERATION = Table(
    "latest_generation",
    "The current revision of each region, hour and fuel.",
    STAGE_GENERATION.columns,
    key=("region", "hour_utc", "fuel_type"),
    dated_by="hour_utc",
)
LATEST_LOAD = Table(
    "latest_load",
    "The current revision of each facility and hour.",
    STAGE_FACILITY_LOAD.columns,
    key=("facility_id", "hour_utc"),
    dated_by="hour_utc",
)
GRID_TOTALS = Table(
    "grid_totals_hourly",
    "Generation and CO2 of each region and hour, over all fuels.",
    (
        "region",
        "hour_utc",
        "generation_mwh",
        "estimated_co2_kg",
        "carbon_free_generation_mwh",
        "fuel_count",
        "ingested_at",
    ),
    key=("region", "hour_utc"),
)

# History, facts and marts

FACILITY_HISTORY = Table(
    "facility_history",
    "Every observed version of each facility, with its validity.",
    (*FACILITIES.columns, "version_no", "scd_id", "valid_from", "valid_to"),
    key=("facility_id", "version_no"),
)
DIM_FACILITIES = Table(
    "dim_facilities",
    "The open version of each facility.",
    FACILITIES.columns,
    key=FACILITIES.key,
)
GRID_FACT = Table(
    "grid_intensity_hourly",
    "Production-based carbon intensity and carbon-free share of each region and hour.",
    (
        "grid_hour_id",
        "region",
        "hour_utc",
        "generation_mwh",
        "estimated_co2_kg",
        "carbon_free_generation_mwh",
        "production_co2_kg_per_mwh",
        "carbon_free_share",
        "fuel_count",
        "ingested_at",
    ),
    key=("region", "hour_utc"),
    dated_by="hour_utc",
)
AUDITED_GRID_FACT = Table(
    "grid_intensity_audited",
    "The grid fact, with the delivery that last touched each hour.",
    (*GRID_FACT.columns, "refreshed_by_batch"),
    key=GRID_FACT.key,
    dated_by="hour_utc",
)
FACILITY_FACT = Table(
    "facility_emissions_hourly",
    "Estimated CO2 of each facility and hour. Unmatched readings stay, with nulls.",
    (
        "facility_hour_id",
        "facility_id",
        "region",
        "hour_utc",
        "load_mwh",
        "production_co2_kg_per_mwh",
        "carbon_free_share",
        "estimated_production_proxy_co2_kg",
    ),
    key=("facility_id", "hour_utc"),
    dated_by="hour_utc",
)
FACILITY_DAILY = Table(
    "facility_emissions_daily",
    "Load, estimated CO2 and data coverage of each facility and UTC day.",
    (
        "facility_id",
        "region",
        "date_utc",
        "observed_hours",
        "matched_grid_hours",
        "load_mwh",
        "estimated_production_proxy_co2_kg",
        "load_weighted_co2_kg_per_mwh",
        "load_weighted_carbon_free_share",
    ),
    key=("facility_id", "date_utc"),
    dated_by="date_utc",
)
CLEANER_WINDOWS = Table(
    "cleaner_windows",
    "In hindsight, the lowest-carbon window for a flexible job in each region and UTC day.",
    (
        "region",
        "date_utc",
        "best_start_hour_utc",
        "best_co2_kg_per_mwh",
        "baseline_co2_kg_per_mwh",
        "job_energy_mwh",
        "illustrative_co2_difference_kg",
    ),
    key=("region", "date_utc"),
    dated_by="date_utc",
)
REGION_DAILY = Table(
    "region_daily",
    "Generation, CO2 and generation-weighted intensity of each region and UTC day.",
    (
        "region",
        "date_utc",
        "observed_hours",
        "generation_mwh",
        "estimated_co2_kg",
        "generation_weighted_co2_kg_per_mwh",
        "failed_checks",
    ),
    key=("region", "date_utc"),
    dated_by="date_utc",
)

# Uploads and feeds

UPLOADED_READINGS = Table(
    "uploaded_readings",
    "Meter readings of accepted uploads, still in local time.",
    ("reading_id", "facility_id", "local_hour", "time_zone", "load_kwh", "ingested_at"),
    key=("reading_id",),
)
REJECTED_LINES = Table(
    "rejected_upload_lines",
    "The malformed lines that made an uploaded file fail.",
    METER_CSV_LINES.columns,
    key=("file_name", "line_id"),
)
UPLOADS_SET_ASIDE = Table(
    "uploads_set_aside",
    "Readings of accepted uploads that could not be added to the meter log.",
    (*UPLOADED_READINGS.columns, "outcome"),
    key=("reading_id", "outcome"),
)
DATASETS = Table(
    "datasets",
    "Where the data in each source table came from, and on what terms.",
    (
        "source_table",
        "data_kind",
        "release",
        "source_url",
        "license",
        "attribution",
        "units",
        "time_zone",
        "factor_method",
        "geographic_scope",
    ),
    key=("source_table", "source_url"),
)
FEED_PROVENANCE = Table(
    "feed_provenance",
    "Where each generation reading from a public feed came from.",
    ("reading_id", "dataset", "release", "license", "file_name", "ingested_at"),
    key=("reading_id",),
)
FEED_REJECTS = Table(
    "feed_rejects",
    "Feed records that could not be mapped onto the generation log.",
    ("file_name", "feed_record", "reasons"),
    key=("file_name", "feed_record"),
)

# Data quality

CHECK_RESULTS = Table(
    "check_results",
    "Failure counts of the data checks that ran last.",
    ("relation", "check_name", "column_name", "failures", "passed"),
    key=("relation", "check_name", "column_name"),
)
CHECK_HISTORY = Table(
    "check_history",
    "Failure counts of the data checks after every build, with the delivery that it followed.",
    ("run_no", "batch_id", *CHECK_RESULTS.columns, "failures_change"),
    key=("run_no", *CHECK_RESULTS.key),
)
CONTROL_TOTALS = Table(
    "control_totals",
    "Rows, MWh and CO2 of each relation, from the last build that was asked for them.",
    ("relation", "row_count", "total_mwh", "total_co2_kg"),
    key=("relation",),
)
FORECAST_ERRORS = Table(
    "forecast_errors",
    "Held-out error of each forecast, by the first day that it covers.",
    (
        "forecast_of",
        "date_utc",
        "scored_hours",
        "forecast_mae",
        "baseline_mae",
        "error_ratio",
    ),
    key=("forecast_of", "date_utc"),
)
ACCEPTED_GENERATION = Table(
    "accepted_generation",
    "Staged generation revisions without a fault.",
    STAGE_GENERATION.columns,
    key=STAGE_GENERATION.key,
)
ACCEPTED_LOAD = Table(
    "accepted_facility_load",
    "Staged meter revisions without a fault.",
    STAGE_FACILITY_LOAD.columns,
    key=STAGE_FACILITY_LOAD.key,
)
QUARANTINED_GENERATION = Table(
    "quarantined_generation",
    "Staged generation revisions that were set aside, unrepaired.",
    (*STAGE_GENERATION.columns, "reasons"),
    key=STAGE_GENERATION.key,
)
QUARANTINED_LOAD = Table(
    "quarantined_facility_load",
    "Staged meter revisions that were set aside, unrepaired.",
    (*STAGE_FACILITY_LOAD.columns, "reasons"),
    key=STAGE_FACILITY_LOAD.key,
)
COUNTED_FILES = Table(
    "counted_meter_files",
    "The streamed files whose readings are in the counts per hour of arrival.",
    ("file_name",),
    key=("file_name",),
)
METER_ARRIVALS = Table(
    "meter_arrival_quality",
    "Faulty and late meter readings per hour of arrival.",
    (
        "arrival_hour_utc",
        "readings",
        "null_readings",
        "negative_readings",
        "unknown_facility_readings",
        "late_readings",
    ),
    key=("arrival_hour_utc",),
)

# Relations registered in the Spark catalog, grouped by namespace.

LAYERS = {
    "raw": (GRID_GENERATION, FACILITY_LOAD, FACILITIES),
    "reference": (FUEL_FACTORS, BACKFILLED_FACTORS, GRID_REGIONS, DATASETS),
    "staging": (STAGE_GENERATION, STAGE_FACILITY_LOAD, STAGE_FACILITIES),
    "intermediate": (LATEST_GENERATION, LATEST_LOAD, GRID_TOTALS),
    "snapshots": (FACILITY_HISTORY,),
    "marts": (
        DIM_FACILITIES,
        GRID_FACT,
        FACILITY_FACT,
        FACILITY_DAILY,
        CLEANER_WINDOWS,
        REGION_DAILY,
    ),
    "quality": (CHECK_RESULTS, CHECK_HISTORY, CONTROL_TOTALS, FORECAST_ERRORS),
}
LAYER_OF = {table: layer for layer, tables in LAYERS.items() for table in tables}
