"""Clustering of pickup zones by hourly demand profile.

Uses trip-weighted k-means: the profiles stay in Spark, and each iteration is one job that returns k
centroids. Unlike MLlib's implementation, this one always converges to a fixed point, does not lose
clusters, and has an initialization that is independent of partitioning.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.literals import array_literal
from meterlake.functions.wallclock import WEEKEND
from meterlake.sources.scratch import cached, materialize

_SLOTS = 48


def zone_demand_clusters(silver: DataFrame, k: int = 5) -> DataFrame:
    """Cluster zones by their share of trips in each weekday and weekend hour.

    Each cluster is identified by its lowest zone id. Produces k clusters, or one per distinct
    profile if there are fewer than k.
    """
    profiles = materialize(_build_demand_profiles(silver), "zone_profiles")
    with cached(profiles):
        centroids = _fit_kmeans(profiles, k)
    return _assign_clusters(profiles, centroids).select(
        "location_id",
        "trip_count",
        "peak_hour",
        F.min("location_id").over(Window.partitionBy("cluster")).alias("cluster_id"),
        "squared_distance",
    )


def _build_demand_profiles(silver: DataFrame) -> DataFrame:
    slot = F.expr(f"int(pickup_hour) + IF(pickup_dow IN {WEEKEND}, 24, 0) AS slot")
    dense_counts = F.expr(
        f"transform(sequence(0, {_SLOTS - 1}), s -> coalesce(by_slot[s], 0))"
    )
    return (
        silver.select("pulocationid", slot)
        .groupBy("pulocationid", "slot")
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trip_count"),
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS by_slot"),
        )
        .withColumn("trips", dense_counts)
        .withColumn(
            "by_hour",
            F.expr("transform(sequence(0, 23), h -> trips[h] + trips[h + 24])"),
        )
        .selectExpr(
            "pulocationid AS location_id",
            "trip_count",
            "array_position(by_hour, array_max(by_hour)) - 1 AS peak_hour",
            "trips",
            "transform(trips, n -> n / trip_count) AS shares",
        )
    )


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each profile's nearest centroid as ``cluster``, and the ``squared_distance`` to it."""
    squared_diffs = "zip_with(shares, centre, (a, b) -> (a - b) * (a - b))"
    distances = f"transform(centres, centre -> aggregate({squared_diffs}, 0D, (sum, x) -> sum + x))"
    return (
        profiles.withColumn("centres", array_literal(centroids))
        .withColumn("distances", F.expr(distances))
        .selectExpr(
            *profiles.columns,
            "array_min(distances) AS squared_distance",
            "array_position(distances, array_min(distances)) AS cluster",
        )
    )


def _fit_kmeans(profiles: DataFrame, k: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, starting from a single cluster.

    While there are fewer than k clusters, the profile with the highest cost seeds a new one.
    """
    slot_totals = ", ".join(f"sum(trips[{slot}])" for slot in range(_SLOTS))
    centroids = np.zeros((1, _SLOTS))
    while True:
        clusters = sorted(
            _assign_clusters(profiles, centroids)
            .groupBy("cluster")
            .agg(
                F.expr(f"array({slot_totals}) AS trips"),
                F.expr(
                    "max(struct(trip_count * squared_distance AS cost, shares)) AS worst"
                ),
            )
            .collect()
        )
        if not clusters:
            return centroids
        # Divide integer counts so the centroid of identical profiles equals that profile exactly.
        new_centroids = [
            np.divide(cluster.trips, sum(cluster.trips)) for cluster in clusters
        ]
        worst_fit = max(cluster.worst for cluster in clusters)
        if len(new_centroids) < k and worst_fit.cost > 0:
            new_centroids.append(worst_fit.shares)
        if np.array_equal(new_centroids, centroids):
            return centroids
        centroids = np.array(new_centroids)
