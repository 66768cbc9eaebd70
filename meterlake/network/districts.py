"""Community detection that groups zones into dispatch districts by passenger traffic.

Uses Louvain-style modularity optimisation (Blondel et al., 2008). The edges stay in Spark, which
finds every zone's best move in one job per iteration. Only the model, one district label per
zone, is held on the driver.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from meterlake.functions.literals import array_literal
from meterlake.schemas import ROUTE
from meterlake.sources.scratch import cached, materialize

_ZONES_PER_TASK = 64


def dispatch_districts(silver: DataFrame, min_gain: float = 1e-7) -> DataFrame:
    """Assign each zone with inter-zone trips to a district, identified by its lowest zone id.

    At convergence, no zone move or district merge improves modularity by more than ``min_gain``.
    """
    edges = materialize(
        silver.filter("pulocationid <> dolocationid")
        .groupBy(*ROUTE)
        .count()
        .selectExpr(
            "stack(2, pulocationid, dolocationid, dolocationid, pulocationid)", "count"
        )
        .toDF("location_id", "neighbour_id", "trips"),
        "edges",
    )
    zones = materialize(
        edges.groupBy("location_id")
        .agg(F.sum("trips").alias("linked_trips"))
        .withColumn("slot", F.row_number().over(Window.orderBy("location_id")) - 1),
        "zones",
    )
    zone_rows = sorted(zones.select("slot", "linked_trips").collect())
    volumes = np.array([trips for _, trips in zone_rows], dtype=float)

    # Co-locate each zone's edges in one partition so finding its best move needs no shuffle.
    graph = (
        edges.join(zones.select("location_id", "slot"), "location_id")
        .join(
            zones.selectExpr("location_id AS neighbour_id", "slot AS neighbour"),
            "neighbour_id",
        )
        .repartition(1 + len(volumes) // _ZONES_PER_TASK, "slot")
    )
    with cached(graph):
        district = array_literal(_optimise_modularity(graph, volumes, min_gain))

    zone_district = district[F.col("slot")]
    neighbour_district = district[F.col("neighbour")]
    district_window = Window.partitionBy("district")
    global_window = Window.partitionBy()
    total_volume = F.sum("linked_trips").over(global_window)
    expected_trips = F.col("linked_trips") * (
        F.sum("linked_trips").over(district_window) / total_volume
    )
    return (
        graph.groupBy("location_id", zone_district.alias("district"))
        .agg(
            F.sum("trips").alias("linked_trips"),
            F.sum(
                F.when(zone_district == neighbour_district, F.col("trips")).otherwise(0)
            ).alias("inside"),
        )
        .withColumn("contribution", (F.col("inside") - expected_trips) / total_volume)
        .select(
            "location_id",
            "linked_trips",
            F.min("location_id").over(district_window).alias("district_id"),
            F.sum("contribution").over(global_window).alias("modularity"),
        )
    )


def _optimise_modularity(
    graph: DataFrame, volumes: np.ndarray, min_gain: float
) -> np.ndarray:
    """Move individual zones, then merge districts, until neither improves modularity."""
    district = np.arange(len(volumes))
    apply_moves = partial(_apply_best_moves, graph, volumes, district, min_gain)
    improving = len(volumes) > 0
    while improving:
        improving = apply_moves(merge=False) or apply_moves(merge=True)
    return district


def _apply_best_moves(
    graph: DataFrame,
    volumes: np.ndarray,
    district: np.ndarray,
    min_gain: float,
    merge: bool,
) -> bool:
    """Apply the best non-conflicting moves to ``district`` in place; return whether it changed.

    The unit being moved is a zone, or a whole district if ``merge`` is set. No district is both a
    source and a target in one iteration, so earlier moves can only increase the trips gained by a
    later one. Modularity gains are therefore never overestimated and the search cannot cycle.
    """
    unit = district.copy() if merge else np.arange(len(volumes))
    total_volume = volumes.sum()
    unit_volume = np.bincount(unit, volumes)
    district_volume = np.bincount(district, volumes)
    moves = _find_best_moves(
        graph, district, unit_volume / total_volume, district_volume, merge
    ).collect()

    def modularity_gain(move: Row) -> float:
        moved_volume = unit_volume[move.unit]
        volume_diff = district_volume[move.target] - (
            district_volume[move.home] - moved_volume
        )
        return (
            2
            * (move.trips_gained - moved_volume * volume_diff / total_volume)
            / total_volume
        )

    sources, targets = set(), set()
    for move in sorted(moves, key=lambda move: (-modularity_gain(move), move.unit)):
        if (
            move.home not in targets
            and move.target not in sources
            and modularity_gain(move) > min_gain
        ):
            sources.add(move.home)
            targets.add(move.target)
            district[unit == move.unit] = move.target
            district_volume[move.home] -= unit_volume[move.unit]
            district_volume[move.target] += unit_volume[move.unit]
    return bool(sources)


def _find_best_moves(
    graph: DataFrame,
    district: np.ndarray,
    unit_share: np.ndarray,
    district_volume: np.ndarray,
    merge: bool,
) -> DataFrame:
    """Return each unit's best target district and the trips it would gain by moving there.

    Other districts are ranked by observed minus expected trips between them and the unit.
    """
    expected = (
        array_literal(unit_share)[F.col("unit")]
        * array_literal(district_volume)[F.col("target")]
    )
    return (
        graph.withColumn("districts", array_literal(district))
        .selectExpr(
            f"int({'districts[slot]' if merge else 'slot'}) AS unit",
            "int(districts[slot]) AS home",
            "int(districts[neighbour]) AS target",
            "trips",
        )
        .filter("home <> target" if merge else "TRUE")
        .groupBy("unit", "home", "target")
        .agg(F.expr("sum(trips) AS trips"))
        .withColumn("chance", expected)
        .groupBy("unit", "home")
        .agg(
            F.expr("sum(IF(target = home, trips, 0)) AS trips_at_home"),
            F.expr(
                "max(IF(target = home, NULL, struct(trips - chance, target, trips))) AS best"
            ),
        )
        .filter("best IS NOT NULL")
        .selectExpr(
            "unit", "home", "best.target", "best.trips - trips_at_home AS trips_gained"
        )
    )
