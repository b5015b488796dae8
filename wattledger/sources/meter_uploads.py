"""Parse meter CSV files uploaded by facilities, whose reading hours are in local time.

The format is stricter than Spark's CSV reader, which would accept `1e3` as a load or a date
without a time. Lines are therefore validated with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import METER_CSV_LINES, UPLOADED_READINGS
from wattledger.functions.measures import kwh_to_mwh
from wattledger.functions.zones import (
    resolve_iana_zone,
    is_ambiguous_time,
    is_nonexistent_time,
    to_utc,
)
from wattledger.operators.keyed import get_first_per_key

HEADER = ",".join(UPLOADED_READINGS.columns)

# Possessive quantifiers never backtrack, so matching takes linear time on lines of any length.
_TEXT_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"


def _build_optional_pattern(pattern: str) -> str:
    return f'(?:"(?:{pattern})?"|(?:{pattern})?)'


_FIELD_PATTERNS = (
    _TEXT_PATTERN,
    _TEXT_PATTERN,
    _build_optional_pattern(_TIMESTAMP_PATTERN),
    _TEXT_PATTERN,
    _build_optional_pattern(_DECIMAL_PATTERN),
    _build_optional_pattern(_TIMESTAMP_PATTERN),
)
_RECORD_PATTERN = rf"\A{','.join(_FIELD_PATTERNS)}\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the six parsed fields and a `malformed` flag, skipping empty lines and headers.

    All six fields are null for a malformed line. Values are not trimmed; empty fields become null.
    """
    line = F.col("line_text")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_TEXT_PATTERN}),")
    )
    records_df = lines_df.filter(~line.isin("", HEADER)).withColumn(
        "fields",
        F.when(line.rlike(_RECORD_PATTERN), F.transform(fields, _unquote_field)),
    )
    raw_values = {
        name: F.col("fields")[i] for i, name in enumerate(UPLOADED_READINGS.columns)
    }
    typed_values = {
        f.name: raw_values[f.name].try_cast(f.dataType)
        for f in UPLOADED_READINGS.schema
    }
    is_malformed = raw_values["reading_id"].isNull()
    for column in ("local_hour", "ingested_at"):
        is_malformed |= raw_values[column].isNotNull() & typed_values[column].isNull()
    return records_df.withColumn("malformed", is_malformed).select(
        *METER_CSV_LINES.columns,
        *(
            F.when(~F.col("malformed"), value).alias(name)
            for name, value in typed_values.items()
        ),
        "malformed",
    )


def with_file_accepted_flag(parsed_df: DataFrame) -> DataFrame:
    """Add `file_accepted` to parsed lines. A file is rejected if any of its lines is malformed."""
    failed_files_df = (
        parsed_df.filter("malformed")
        .selectExpr("file_name", "true AS file_failed")
        .distinct()
    )
    flagged_df = parsed_df.join(failed_files_df, "file_name", "left")
    return flagged_df.selectExpr(
        *parsed_df.columns, "file_failed IS NULL AS file_accepted"
    )


def get_accepted_readings(flagged_df: DataFrame) -> DataFrame:
    """Return readings from accepted files, deduplicated to the first line per reading ID."""
    deduplicated_df = get_first_per_key(
        flagged_df.filter("file_accepted"), ["reading_id"], ["line_id"]
    )
    return deduplicated_df.select(*UPLOADED_READINGS.columns)


def with_utc_hours(readings_df: DataFrame) -> DataFrame:
    """Add `hour_utc`, `load_mwh` and `status` to uploaded readings without dropping any rows.

    `status` is 'no_time', 'unknown_zone' or 'skipped' (e.g. a DST gap) if there is no UTC time,
    'ambiguous' if the earlier of two possible UTC times was used, and 'ok' otherwise.
    """
    local_hour = F.col("local_hour")
    zone = F.col("zone")
    status = (
        F.when(local_hour.isNull(), "no_time")
        .when(zone.isNull(), "unknown_zone")
        .when(is_nonexistent_time(local_hour, zone), "skipped")
        .when(is_ambiguous_time(local_hour, zone), "ambiguous")
        .otherwise("ok")
    )
    return (
        readings_df.withColumn(
            "zone", resolve_iana_zone(readings_df.sparkSession, "time_zone")
        )
        .withColumn("status", status)
        .select(
            *readings_df.columns,
            F.when(F.col("status") != "skipped", to_utc(local_hour, zone)).alias(
                "hour_utc"
            ),
            kwh_to_mwh(F.col("load_kwh")).alias("load_mwh"),
            "status",
        )
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
