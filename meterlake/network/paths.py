"""All-pairs shortest paths between zones, including pairs with no direct trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.network.links import ZONE_PAIR_KEYS
from meterlake.sources.scratch import materialize

_STEPS_PER_JOB = 4


def shortest_travel_times(links: DataFrame) -> DataFrame:
    """Return the minimum ``seconds`` per reachable zone pair, breaking ties by fewest ``legs``.

    Runs Bellman-Ford from all zones at once. Paths are partitioned by origin, which relaxation
    never changes, so several iterations run in one job without a shuffle between them.
    """
    links = materialize(links, "links")
    self_loops = links.selectExpr(
        "from_location_id", "from_location_id AS same", "0", "0"
    ).distinct()
    edges = links.withColumn("legs", F.lit(1)).union(self_loops)
    edges = edges.toDF("via", "next_id", "more_seconds", "more_legs")

    paths = links.selectExpr(
        "*", "1L AS legs", "seconds AS direct_seconds", "TRUE AS improved"
    )
    while not paths.filter("improved").isEmpty():
        paths = paths.repartition(
            links.sparkSession.sparkContext.defaultParallelism, ZONE_PAIR_KEYS[0]
        )
        for _ in range(_STEPS_PER_JOB):
            paths = _relax_paths(paths, edges)
        paths = materialize(paths, "paths")
    return paths.drop("improved")


def _relax_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each newly improved path by at most one edge and keep the best path per zone pair."""
    # Give unchanged paths non-matching join keys. A single null key would skew the partitions.
    join_condition = F.expr(
        "improved AND IF(improved, to_location_id, ~to_location_id) = via"
    )
    return (
        paths.join(edges, join_condition, "left")
        .selectExpr(
            "from_location_id",
            "coalesce(next_id, to_location_id) AS to_location_id",
            "seconds + coalesce(more_seconds, 0) AS seconds",
            "coalesce(more_legs, 0) AS is_new",
            "legs",
            "direct_seconds",
        )
        .filter("from_location_id <> to_location_id")
        .groupBy(*ZONE_PAIR_KEYS)
        # A new path has more legs than any earlier one, so prefer the existing path on ties.
        .agg(
            F.min("seconds").alias("seconds"),
            F.expr("min_by(legs + is_new, 2 * seconds + is_new) AS legs"),
            F.expr("max(IF(is_new = 0, direct_seconds, NULL)) AS direct_seconds"),
            F.expr("min_by(is_new, 2 * seconds + is_new) = 1 AS improved"),
        )
    )
