"""Import uploaded meter files, accepting or rejecting each in full, and update the marts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import (
    FACILITY_DAILY,
    FACILITY_LOAD,
    LATEST_LOAD,
    REJECTED_LINES,
    UPLOADED_READINGS,
    UPLOADS_SET_ASIDE,
)
from wattledger.functions.clock import truncate_to_hour
from wattledger.operators.facility import CO2
from wattledger.operators.joins import bloom_prefilter
from wattledger.operators.keyed import join_on_key
from wattledger.operators.revisions import latest_revision
from wattledger.plans.load import land
from wattledger.plans.refresh import restate_facilities
from wattledger.plans.scope import append_new_keys
from wattledger.runtime.scratch import materialize
from wattledger.runtime.threads import run_concurrently
from wattledger.sources.days import collect_distinct_days
from wattledger.sources.meter_uploads import (
    get_accepted_readings,
    parse_lines,
    with_file_accepted_flag,
    with_utc_hours,
)
from wattledger.sources.warehouse import Transaction, Warehouse


class UploadReport(NamedTuple):
    """The outcome of each reading in the accepted files, and the files that were rejected."""

    receipts: DataFrame
    failed_files: DataFrame


def import_uploads(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store readings from well-formed files, deduplicated by ID, and other files' malformed lines.

    Returns every parsed line with `malformed` and `file_accepted` flags. Reimporting the same
    lines adds no rows.
    """
    with warehouse.transaction() as tx:
        return _import_lines(tx, lines).drop("line_text")


def apply_uploads(warehouse: Warehouse, lines: DataFrame) -> UploadReport:
    """Import meter files, append their valid readings to the log, and restate the affected days.

    A reading is rejected, with the reason in `outcome`, if its local hour does not map to exactly
    one UTC time, if that time is 'off_hour', or if its ID is 'already_stored'. The rest become
    'current' or 'superseded' like any revision. The receipt for a current reading includes the ID
    of the reading it replaced and the day's updated CO2. All changes are committed atomically, and
    repeating an upload leaves the stored values unchanged.
    """
    with warehouse.transaction() as tx:
        flagged_lines = _import_lines(tx, lines)
        previous_snapshot = warehouse.latest()
        readings = materialize(
            _with_rejection_reason(
                get_accepted_readings(flagged_lines), tx.read(FACILITY_LOAD)
            )
        )
        rejected_df = readings.filter("outcome IS NOT NULL").select(
            *UPLOADS_SET_ASIDE.columns
        )
        append_new_keys(tx, UPLOADS_SET_ASIDE, rejected_df)
        valid_df = readings.filter("outcome IS NULL").select(*FACILITY_LOAD.columns)
        appended_df = tx.append(FACILITY_LOAD, valid_df)
        days = collect_distinct_days(appended_df, FACILITY_LOAD.dated_by)
        restate_facilities(tx, days)

    impact_df = _compute_upload_impact(
        appended_df,
        previous_snapshot.read(FACILITY_LOAD, days),
        tx.read(FACILITY_DAILY, days),
    )
    receipts = readings.join(impact_df, "reading_id", "left").selectExpr(
        "reading_id",
        "facility_id",
        "hour_utc",
        "load_mwh",
        "coalesce(outcome, effect, 'superseded') AS outcome",
        "replaced_reading_id",
        "day_co2_kg",
    )
    malformed_by_file = flagged_lines.filter("malformed").groupBy("file_name")
    return UploadReport(
        receipts, malformed_by_file.agg(F.count("*").alias("malformed_lines"))
    )


def _import_lines(tx: Transaction, lines: DataFrame) -> DataFrame:
    flagged_lines = with_file_accepted_flag(materialize(parse_lines(lines)))
    malformed_lines = flagged_lines.filter("malformed").select(*REJECTED_LINES.columns)
    run_concurrently(
        tx.spark,
        partial(land, tx, UPLOADED_READINGS, get_accepted_readings(flagged_lines)),
        partial(append_new_keys, tx, REJECTED_LINES, malformed_lines),
    )
    return flagged_lines


def _with_rejection_reason(uploaded_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Convert the readings to UTC, and set `outcome` for those that cannot be appended."""
    existing_ids = log_df.selectExpr("reading_id", "true AS stored")
    flagged_df = uploaded_df.join(
        bloom_prefilter(existing_ids, uploaded_df, ["reading_id"]), "reading_id", "left"
    )
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("hour_utc") != truncate_to_hour("hour_utc"), "off_hour")
        .when(F.col("stored"), "already_stored")
    )
    return with_utc_hours(flagged_df).withColumn("outcome", outcome)


def _compute_upload_impact(
    appended_df: DataFrame, previous_log_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return the appended readings that are now current, with the replaced ID and daily CO2."""
    key_columns = LATEST_LOAD.key
    previous_readings = latest_revision(
        bloom_prefilter(previous_log_df, appended_df, key_columns), key_columns
    )
    candidates = appended_df.selectExpr("*", "'current' AS effect").unionByName(
        previous_readings, True
    )
    current_readings = latest_revision(candidates, key_columns).filter(
        "effect IS NOT NULL"
    )
    replaced_ids = previous_readings.selectExpr(
        *key_columns, "reading_id AS replaced_reading_id"
    )
    enriched_df = join_on_key(
        current_readings.selectExpr("*", "date(hour_utc) date_utc"),
        replaced_ids,
        key_columns,
        "left",
    )
    daily_totals = daily_df.selectExpr(*FACILITY_DAILY.key, f"{CO2} AS day_co2_kg")
    return join_on_key(enriched_df, daily_totals, FACILITY_DAILY.key, "left").select(
        "reading_id", "effect", "replaced_reading_id", "day_co2_kg"
    )
