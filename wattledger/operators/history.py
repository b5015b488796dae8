"""Facility history as a slowly changing dimension (SCD type 2), built from full register snapshots.

* A new facility opens a version at its `updated_at`, even if that is null.
* A strictly later `updated_at` closes the current version and opens the next. Other updates are
  ignored, as are all updates to a version with a null `valid_from`.
* A facility missing from a snapshot has its version closed at the snapshot time.
* A facility that reappears opens a version at the later of that close time and its `updated_at`.

Each validity bound is therefore a running maximum of timestamps, so window functions can apply any
number of snapshots in one pass. A window partition holds one row per snapshot, regardless of the
register's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.catalog import DIM_FACILITIES, FACILITIES, FACILITY_HISTORY
from wattledger.functions.clock import timestamp
from wattledger.functions.keys import row_key
from wattledger.operators.keyed import get_first_per_key
from wattledger.operators.staging import stage_facilities
from wattledger.runtime.frames import create_small_dataframe

# Snapshots are numbered from 1 in `copy_no`. A stored open version counts as an observation just
# before the first snapshot; a closed one is placed one step earlier so that a gap follows it.
_STORED_OPEN, _STORED_CLOSED = 0, -1


def get_snapshot_times(snapshots: DataFrame) -> list[datetime]:
    """Return the distinct snapshot timestamps in ascending order."""
    return sorted(
        time
        for (time,) in snapshots.select("observed_at").dropna().distinct().collect()
    )


def facility_history(snapshots: DataFrame) -> DataFrame:
    """Build the facility history by replaying all register snapshots."""
    empty_history = create_small_dataframe(
        snapshots.sparkSession, [], FACILITY_HISTORY.schema
    )
    return extend_history(empty_history, snapshots, get_snapshot_times(snapshots))


def extend_history(
    history: DataFrame, snapshots: DataFrame, times: Sequence[datetime]
) -> DataFrame:
    """Apply the register snapshots taken at `times` to `history`.

    `times` must be ascending. A timestamp with no rows in `snapshots` is treated as an empty
    snapshot, which closes every open version.
    """
    if not times:
        return history
    observations = _get_stored_observations(history, times[0]).unionByName(
        _get_new_observations(snapshots, times)
    )
    versions = _close_versions(_open_versions(observations)).filter(
        F.col("copy_no") > _STORED_CLOSED
    )
    return history.filter("valid_to IS NOT NULL").unionByName(
        versions.select(*history.columns)
    )


def get_current_facilities(history: DataFrame) -> DataFrame:
    """Return the open version of each facility, without the SCD metadata columns."""
    return history.filter("valid_to IS NULL").select(*DIM_FACILITIES.columns)


def detect_facility_changes(snapshots: DataFrame) -> DataFrame:
    """Derive change events, with the old and new owner and region, from register snapshots.

    A new version emits 'registered', 'returned', 'sold', 'moved', 'sold_and_moved' or, for any
    other change, 'updated'. A facility missing from a snapshot emits 'removed'. Removals are
    detected from the snapshots because a facility that reappears unchanged leaves no gap in its
    history.
    """
    versions = _close_versions(
        _open_versions(_get_new_observations(snapshots, get_snapshot_times(snapshots)))
    )
    window = Window.partitionBy("facility_id").orderBy("copy_no")
    transitions = versions.withColumns(
        {
            "old": F.lag(F.struct("owner_name", "region")).over(window),
            "ends_stay": ~F.lead("stay_no").over(window).eqNullSafe(F.col("stay_no")),
        }
    )
    owner_changed, region_changed = (
        F.expr(f"NOT old.{name} <=> {name}") for name in ("owner_name", "region")
    )
    change_type = (
        F.when(F.isnull("old"), "registered")
        .when(F.col("arrives"), "returned")
        .when(owner_changed & region_changed, "sold_and_moved")
        .when(owner_changed, "sold")
        .when(region_changed, "moved")
        .otherwise("updated")
    )
    removal = F.when(F.expr("ends_stay AND stay_end IS NOT NULL"), "removed")
    events_expr = """stack(2,
        opening, valid_from, old.owner_name, owner_name, old.region, region,
        removal, valid_to, owner_name, NULL, region, NULL
    ) AS (change, changed_at, old_owner_name, new_owner_name, old_region, new_region)"""
    labelled = transitions.withColumns({"opening": change_type, "removal": removal})
    return labelled.selectExpr("facility_id", "version_no", events_expr).filter(
        "change IS NOT NULL"
    )


def _get_stored_observations(
    history: DataFrame, first_snapshot_time: datetime
) -> DataFrame:
    latest_versions = get_first_per_key(history, ["facility_id"], ["version_no DESC"])
    snapshot_no = F.when(F.isnull("valid_to"), _STORED_OPEN).otherwise(_STORED_CLOSED)
    return latest_versions.select(
        *FACILITIES.columns,
        snapshot_no.alias("copy_no"),
        F.coalesce("valid_to", timestamp(first_snapshot_time)).alias("next_copy_at"),
        F.col("valid_from").alias("stamp"),
        F.col("version_no").alias("stored_version_no"),
    )


def _get_new_observations(snapshots: DataFrame, times: Sequence[datetime]) -> DataFrame:
    snapshot_index = create_small_dataframe(
        snapshots.sparkSession,
        zip_longest(range(1, len(times) + 1), times, times[1:]),
        "copy_no int, observed_at timestamp_ntz, next_copy_at timestamp_ntz",
    )
    return (
        stage_facilities(snapshots)
        .join(snapshot_index, "observed_at")
        .selectExpr(
            *FACILITIES.columns, "copy_no", "next_copy_at", "updated_at AS stamp"
        )
        .withColumn("stored_version_no", F.lit(None).cast("long"))
    )


def _open_versions(observations: DataFrame) -> DataFrame:
    """Return the observations that open a version.

    Uses gaps and islands: `stay_no` identifies a run of consecutive snapshots containing a facility.
    """
    window = Window.partitionBy("facility_id").orderBy("copy_no")
    snapshot_no = F.col("copy_no")
    is_island_start = ~F.lag(snapshot_no).over(window).eqNullSafe(snapshot_no - 1)
    is_island_end = ~F.lead(snapshot_no).over(window).eqNullSafe(snapshot_no + 1)
    islands = observations.withColumns(
        {
            "arrives": is_island_start,
            "absent_since": F.when(is_island_start, F.lag("next_copy_at").over(window)),
            "missed_at": F.when(is_island_end, F.col("next_copy_at")),
            "first_stamp": F.first("stamp").over(window),
        }
    ).withColumn("stay_no", F.count_if("arrives").over(window))

    has_start = F.expr("stay_no > 1 OR first_stamp IS NOT NULL")
    effective_at = F.when(has_start, F.greatest("stamp", "absent_since"))
    with_bounds = islands.withColumns(
        {
            "valid_from": F.max(effective_at).over(window),
            "seen_before": F.max(effective_at).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "stay_end": F.max("missed_at").over(
                Window.partitionBy("facility_id", "stay_no")
            ),
        }
    )
    return with_bounds.filter("arrives OR valid_from > seen_before")


def _close_versions(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("facility_id").orderBy("copy_no")
    is_superseded = F.lead("stay_no").over(window) == F.col("stay_no")
    valid_to = F.when(is_superseded, F.lead("valid_from").over(window)).when(
        F.isnotnull("stay_end"), F.greatest("stay_end", "valid_from")
    )
    first_version_no = F.coalesce(F.first("stored_version_no").over(window), F.lit(1))
    numbered = versions.withColumns(
        {
            "valid_to": valid_to,
            "version_no": first_version_no + F.row_number().over(window) - 1,
        }
    )
    return numbered.withColumn("scd_id", row_key(*FACILITY_HISTORY.key))
