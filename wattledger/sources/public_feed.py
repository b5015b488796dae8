"""Map a public hourly generation feed to the schema of the raw generation log.

Grid operators and statistics offices publish generation per area, hour and fuel code, and
republish an hour when they revise it. A downloader saves the pages as JSON Lines files::

    {"period": "2025-03-24T19:00:00+01:00", "area": "NORTH", "fuel": "WND",
     "value": "412.5", "unit": "MWh", "published": "2025-03-24T20:05:00Z", "revision": "02"}

Missing fields stay null so that data quality checks can detect them. A record is rejected if a
field is present but cannot be parsed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.casts import to_utc_ntz
from wattledger.sources.datasets import Dataset

_FIELDS = ("period", "area", "fuel", "value", "unit", "published", "revision")

# Conversion factors to kWh. Over one hour, mean power and energy are numerically equal.
_KWH_PER_UNIT = {"kWh": 1.0, "MWh": 1e3, "GWh": 1e6, "kW": 1.0, "MW": 1e3, "GW": 1e6}

# An ISO 8601 timestamp. The UTC offset is required because the instant is ambiguous without it.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


@dataclass(frozen=True)
class Feed:
    """Configuration for a public feed. Unmapped fuel and region codes pass through unchanged."""

    dataset: str
    provenance: Dataset
    fuels: Mapping[str, str] = field(default_factory=dict)
    regions: Mapping[str, str] = field(default_factory=dict)


def map_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines (`feed_record`, `file_name`) into generation readings with their provenance.

    `reasons` lists the rejection reasons and is empty for a valid record. The reading ID ends in
    a hash of the record's fields: a record that is downloaded again, on any page of any release,
    keeps its ID, while a correction gets a new one. The publisher's revision label precedes the
    hash, so ties on publication time resolve to the greater label.
    """
    schema_ddl = ", ".join(f"{name} string" for name in (*_FIELDS, "unparsed"))
    record = F.from_json(
        "feed_record", schema_ddl, {"columnNameOfCorruptRecord": "unparsed"}
    )
    records_df = lines_df.filter(F.col("feed_record").rlike(r"\S")).select(
        "*", F.inline(F.array(record))
    )

    amount = F.col("value").try_cast("double")
    unit_kwh = _map_values("unit", _KWH_PER_UNIT)
    mwh = F.when(unit_kwh < 1e3, amount / (1e3 / unit_kwh)).otherwise(
        amount * (unit_kwh / 1e3)
    )
    hour_utc = _parse_utc_timestamp("period")
    published_at = _parse_utc_timestamp("published")
    rejection_rules = {
        "not_json": F.isnotnull("unparsed"),
        "bad_period": F.isnotnull("period") & hour_utc.isNull(),
        "bad_value": F.isnotnull("value") & amount.isNull(),
        "unknown_unit": F.isnotnull("value") & unit_kwh.isNull(),
        "bad_publication_time": F.isnotnull("published") & published_at.isNull(),
    }
    record_hash = F.md5(F.to_json(F.struct(*_FIELDS)))
    return records_df.select(
        F.concat_ws(" ", F.lit(feed.dataset), "revision", record_hash).alias(
            "reading_id"
        ),
        F.coalesce(_map_values("area", feed.regions), "area").alias("region"),
        hour_utc.alias("hour_utc"),
        F.coalesce(_map_values("fuel", feed.fuels), "fuel").alias("fuel_type"),
        mwh.alias("generation_mwh"),
        published_at.alias("ingested_at"),
        F.lit(feed.dataset).alias("dataset"),
        F.lit(feed.provenance.release).alias("release"),
        F.lit(feed.provenance.license).alias("license"),
        "file_name",
        "feed_record",
        F.concat_ws(
            ",",
            *(
                F.when(condition, reason)
                for reason, condition in rejection_rules.items()
            ),
        ).alias("reasons"),
    )


def _parse_utc_timestamp(column: str) -> Column:
    text = F.col(column)
    return to_utc_ntz(
        F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp")
    )


def _map_values(column: str, mapping: Mapping[str, object]) -> Column:
    if not mapping:
        return F.lit(None)
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, F.col(column))
