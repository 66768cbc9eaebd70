"""Plan the minimum-cost empty moves that rebalance taxis across zones after each day."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.network.daily import broadcast_travel_matrix, apply_plan_by_date
from meterlake.network.links import two_way_links
from meterlake.sources.scratch import materialize

_PLAN_SCHEMA = (
    "pickup_date date, from_location_id bigint, to_location_id bigint, "
    "taxis bigint, link_seconds bigint"
)


def rebalancing_plan(silver: DataFrame) -> DataFrame:
    """Return the taxis to move per date and link to restore each zone's starting taxi count.

    The plan minimises total driving time. Spark aggregates the trips to one surplus per date and
    zone, so each date is solved in one task with one row per zone, regardless of trip count.
    """
    surpluses = materialize(
        silver.selectExpr(
            "pickup_date",
            "stack(2, dolocationid, 1, pulocationid, -1) AS (location_id, taxis)",
        )
        .groupBy("pickup_date", "location_id")
        .agg(F.sum("taxis").alias("surplus")),
        "surpluses",
    )
    travel_bc = broadcast_travel_matrix(
        materialize(two_way_links(silver), "links"), surpluses
    )

    def plan_day(day: pd.DataFrame) -> pd.DataFrame:
        zone_ids, seconds = travel_bc.value
        surplus = np.zeros(len(zone_ids), dtype=np.int64)
        surplus[zone_ids.searchsorted(day.location_id)] = day.surplus
        moves = solve_min_cost_flow(seconds, surplus)
        origins, destinations = moves.nonzero()
        return pd.DataFrame(
            {
                "pickup_date": day.pickup_date.iloc[0],
                "from_location_id": zone_ids[origins],
                "to_location_id": zone_ids[destinations],
                "taxis": moves[origins, destinations],
                "link_seconds": seconds[origins, destinations].astype(np.int64),
            }
        )

    return apply_plan_by_date(surpluses, plan_day, _PLAN_SCHEMA)


def solve_min_cost_flow(seconds: np.ndarray, surplus: np.ndarray) -> np.ndarray:
    """Compute a minimum-cost flow over two-way links using successive shortest paths.

    A reverse residual edge cancels a planned move and has negative cost. Each shortest-path tree
    from the surplus zones fills as many deficits as possible before the next tree is computed.
    """
    surplus = surplus.copy()
    moves = np.zeros(seconds.shape, dtype=np.int64)
    while surplus.any():
        is_reverse = moves.T > 0
        distance, predecessor = _shortest_paths(
            np.where(is_reverse, -seconds, seconds), surplus > 0
        )
        sinks = np.flatnonzero((surplus < 0) & np.isfinite(distance))
        if not len(sinks):
            raise ValueError(
                "the surpluses don't balance within each group of linked zones"
            )
        for sink in sinks[distance[sinks].argsort(kind="stable")]:
            path, source = [], sink
            while predecessor[source] >= 0:
                path.append((predecessor[source], source))
                source = predecessor[source]
            reverse_capacities = [
                moves[end, start] for start, end in path if is_reverse[start, end]
            ]
            flow = min(surplus[source], -surplus[sink], *reverse_capacities)
            for start, end in path:
                if is_reverse[start, end]:
                    moves[end, start] -= flow
                else:
                    moves[start, end] += flow
            surplus[source] -= flow
            surplus[sink] += flow
    return moves


def _shortest_paths(
    cost: np.ndarray, is_source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run multi-source Bellman-Ford and return each zone's distance and predecessor (-1 if none)."""
    distance = np.where(is_source, 0.0, np.inf)
    predecessor = np.full(len(cost), -1)
    frontier = np.flatnonzero(is_source)
    while len(frontier):
        candidate_distance = distance[frontier, None] + cost[frontier]
        improved = np.flatnonzero(candidate_distance.min(axis=0) < distance)
        distance[improved] = candidate_distance[:, improved].min(axis=0)
        predecessor[improved] = frontier[candidate_distance[:, improved].argmin(axis=0)]
        frontier = improved
    return distance, predecessor
