"""Grouping facilities by the shape of their local day, whatever their size."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import is_finite
from wattledger.functions.zones import resolve_iana_zone, to_local
from wattledger.runtime.scratch import materialize
from wattledger.runtime.threads import run_concurrently

_HOURS_OF_DAY = range(24)
_MIN_PARTITIONS = 8
_PROFILES_PER_PARTITION = 10_000
# One run of k-means can end in a poor local optimum, so the best of several is kept.
_KMEANS_RUNS = 3


def build_load_profiles(
    readings: DataFrame, facilities: DataFrame, regions: DataFrame
) -> DataFrame:
    """Each facility's `profile`: its mean load per local hour of day, scaled to average one.

    Negative readings are ignored. A facility needs a time zone, readings in all 24 hours and a
    positive, finite `mean_hourly_mwh`.
    """
    zones = regions.select(
        "region", resolve_iana_zone(regions.sparkSession, "time_zone").alias("zone")
    )
    sites = facilities.join(zones.dropna(), "region").select("facility_id", "zone")
    local_hour = F.hour(to_local(F.col("hour_utc"), F.col("zone"))).alias("local_hour")
    days = (
        readings.filter("hour_utc IS NOT NULL AND load_mwh >= 0")
        .join(sites, "facility_id")
        .groupBy("facility_id", local_hour)
        .agg(F.avg("load_mwh").alias("mwh"))
        .groupBy("facility_id")
        .agg(F.expr("sort_array(collect_list(struct(local_hour, mwh))).mwh AS means"))
        .filter(F.size("means") == len(_HOURS_OF_DAY))
    )
    total = F.aggregate("means", F.lit(0.0), lambda so_far, mwh: so_far + mwh)
    average = F.col("mean_hourly_mwh")
    scaled = F.transform("means", lambda mwh: mwh / average)
    return (
        days.withColumn("mean_hourly_mwh", total / len(_HOURS_OF_DAY))
        .filter((average > 0) & is_finite(average))
        .select("facility_id", average, scaled.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Give each profile a `cluster_id` by k-means, and its `distance` from the cluster's mean."""
    profiles = materialize(profiles)
    assigned = _assign_clusters(profiles, clusters, seed)
    means = assigned.groupBy("cluster_id").agg(
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS_OF_DAY)).alias(
            "centre"
        )
    )
    squares = F.zip_with("profile", "centre", lambda own, mean: F.pow(own - mean, 2))
    distance = F.sqrt(
        F.aggregate(squares, F.lit(0.0), lambda so_far, square: so_far + square)
    )
    # There is one mean per cluster.
    return assigned.join(F.broadcast(means), "cluster_id").select(
        "facility_id", "mean_hourly_mwh", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    count = profiles.count()
    if count == 0:
        return profiles.withColumn("cluster_id", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The starting centres are drawn partition by partition. A layout that depends on the rows
    # alone therefore gives the same grouping on any cluster.
    partitions = _MIN_PARTITIONS + count // _PROFILES_PER_PARTITION
    laid_out = points.repartition(partitions, "facility_id").sortWithinPartitions(
        "facility_id"
    )

    def fit(start: int) -> KMeansModel:
        # Unlike the block solver, the row solver copes with fewer distinct profiles than clusters.
        k_means = KMeans(k=clusters, seed=seed + start, maxIter=100, solver="row")
        return k_means.setPredictionCol("cluster_id").fit(laid_out)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit, n) for n in range(_KMEANS_RUNS))
    )
    return min(models, key=_training_cost).transform(points)


def _training_cost(model: KMeansModel) -> float:
    # Starts that find the same grouping must tie, whatever the order of their sums.
    return float(f"{model.summary.trainingCost:.8g}")
