"""Tests for zone network analyses, checked against dense linear algebra and exhaustive search."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from math import ceil
from statistics import median_low

import numpy as np
import pyarrow as pa
import pytest

from meterlake.network.chains import resolve_chains
from meterlake.network.daily import MAX_ZONES, broadcast_travel_matrix
from meterlake.network.districts import dispatch_districts
from meterlake.network.flows import zone_positioning_value
from meterlake.network.handovers import plan_moves
from meterlake.network.links import ZONE_PAIR_KEYS
from meterlake.network.paths import shortest_travel_times
from meterlake.network.shifts import daily_fleet_size, shift_schedule
from meterlake.queries import network
from meterlake.schemas import DROPOFF, PICKUP
from meterlake.session import run_concurrently
from tests.datasets import MONDAY, make_silver_df, make_trip
from tests.support import assert_same_rows, rows, reference_valid_trips

MATRIX_SIZE = 264


def build_trip_matrix(trips) -> np.ndarray:
    counts = np.zeros((MATRIX_SIZE, MATRIX_SIZE))
    for route, count in Counter(zip(trips.origin, trips.destination)).items():
        counts[route] = count
    return counts


def floyd_warshall(cost: np.ndarray) -> np.ndarray:
    """Return all-pairs shortest path costs using the Floyd-Warshall algorithm."""
    for via in range(len(cost)):
        cost = np.minimum(cost, cost[:, via, None] + cost[via])
    return cost


def make_links_df(spark, links):
    return spark.createDataFrame(
        pa.table(list(zip(*links)), names=[*ZONE_PAIR_KEYS, "seconds"])
    )


def test_flow_shares_match_stationary_distribution(spark, any_data):
    counts = build_trip_matrix(reference_valid_trips(any_data))
    zones = np.flatnonzero(counts.sum(0) + counts.sum(1))
    counts = counts[np.ix_(zones, zones)]
    pickups = counts.sum(1, keepdims=True)
    uniform_prob = 1 / max(len(zones), 1)
    transition_matrix = np.where(
        pickups > 0, 0.85 * counts / pickups.clip(1) + 0.15 * uniform_prob, uniform_prob
    )
    expected_shares = np.linalg.matrix_power(transition_matrix, 512).diagonal()

    result = sorted(rows(network.zone_flow_rank(spark, any_data)))
    assert [row[:3] for row in result] == list(zip(zones, counts.sum(1), counts.sum(0)))
    assert [row[3] for row in result] == pytest.approx(expected_shares, rel=1e-9)


def test_chain_values_satisfy_bellman_equation(spark, any_data):
    trips = reference_valid_trips(any_data)
    counts = build_trip_matrix(trips)
    mean_revenue = np.zeros(MATRIX_SIZE)
    for zone, totals in trips.groupby("origin").total_amount:
        mean_revenue[zone] = totals.mean()
    values = np.linalg.solve(
        np.eye(MATRIX_SIZE) - 0.8 * counts / counts.sum(1)[:, None].clip(1),
        mean_revenue,
    )
    zones = np.flatnonzero(counts.sum(0) + counts.sum(1))

    result = sorted(rows(network.zone_positioning_value(spark, any_data)))
    assert [row[:2] for row in result] == list(zip(zones, counts.sum(1)[zones]))
    assert [row[2] for row in result] == pytest.approx(mean_revenue[zones], rel=1e-12)
    assert [row[3] for row in result] == pytest.approx(values[zones], rel=1e-9)


def test_extreme_fare_does_not_reduce_accuracy_for_other_zones(spark):
    cycle_trips = [
        make_trip(route=(n, n % 5 + 1), total_amount=float(n == 1) + 1)
        for n in range(1, 6)
    ]
    trips_df = make_silver_df(
        spark,
        [
            *cycle_trips,
            make_trip(route=(9, 9), total_amount=1e18),
            make_trip(route=(7, 8)),
        ],
    )
    values = dict(
        rows(zone_positioning_value(trips_df).select("location_id", "chain_value"))
    )
    assert values[1] == pytest.approx(5 + 1 / (1 - 0.8**5), rel=1e-9)
    assert (values[7], values[8], values[9]) == (13.5, 0, pytest.approx(5e18))


def test_travel_times_match_shortest_paths_with_fewest_hops(spark, any_data):
    direct_seconds = {
        route: median_low(durations)
        for route, durations in reference_valid_trips(any_data)
        .groupby(["origin", "destination"])
        .duration
        if len(durations) >= 3 and route[0] != route[1]
    }
    cost = np.full((MATRIX_SIZE, MATRIX_SIZE), np.inf)
    for route, seconds in direct_seconds.items():
        cost[route] = 1000 * seconds + 1
    min_cost = floyd_warshall(cost)
    expected = [
        (
            src,
            dst,
            *divmod(int(min_cost[src, dst]), 1000),
            direct_seconds.get((src, dst)),
        )
        for src, dst in np.argwhere(np.isfinite(min_cost)).tolist()
        if src != dst
    ]
    assert_same_rows(network.zone_shortest_travel_times(spark, any_data), expected)


def test_shortest_path_prefers_faster_multi_hop_route_and_breaks_ties_by_hop_count(
    spark,
):
    links = [(n, n + 1, 10) for n in range(1, 12)] + [(1, 12, 500), (1, 3, 20)]
    paths = {
        row[:2]: row[2:]
        for row in rows(shortest_travel_times(make_links_df(spark, links)))
    }
    assert (paths[1, 12], paths[1, 3], len(paths)) == ((110, 10, 500), (20, 1, 20), 66)


def test_settled_path_does_not_join_on_bitwise_complement_of_zone_id(spark):
    paths_df = shortest_travel_times(make_links_df(spark, [(1, 2, 10), (~2, 4, 20)]))
    assert_same_rows(paths_df, [(1, 2, 10, 1, 10), (~2, 4, 20, 1, 20)])


def test_no_zone_move_or_district_merge_improves_modularity(spark, any_data):
    counts = build_trip_matrix(reference_valid_trips(any_data))
    weights = (counts + counts.T) * (1 - np.eye(MATRIX_SIZE))
    zones = np.flatnonzero(weights.sum(1))
    weights = weights[np.ix_(zones, zones)]
    degrees = weights.sum(1)
    total_weight = max(weights.sum(), 1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / total_weight
    ) / total_weight

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    result = sorted(rows(network.zone_dispatch_districts(spark, any_data)))
    assert [row[:2] for row in result] == list(zip(zones, degrees))
    labels = np.array([row[2] for row in result])
    final_modularity = compute_modularity(labels)
    assert [row[3] for row in result] == pytest.approx([final_modularity] * len(result))
    for target in {*labels, 0}:
        assert target == 0 or target == zones[labels == target].min()
        move_masks = [zones == zone for zone in zones] + [
            labels == label for label in set(labels)
        ]
        for mask in move_masks:
            assert (
                compute_modularity(np.where(mask, target, labels))
                <= final_modularity + 1e-6
            )


def test_two_cliques_joined_by_bridge_form_two_districts(spark):
    routes = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (3, 4), (7, 7)]
    districts_df = dispatch_districts(
        make_silver_df(spark, [make_trip(route=route) for route in routes])
    )
    district_by_zone = dict(rows(districts_df.select("location_id", "district_id")))
    assert district_by_zone == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}


def test_rebalancing_conserves_flow_and_leaves_no_negative_residual_cycle(
    spark, any_data
):
    trips = reference_valid_trips(any_data)
    trips = trips[trips.origin != trips.destination]
    travel_seconds = np.full((MATRIX_SIZE, MATRIX_SIZE), np.inf)
    endpoints = trips[["origin", "destination"]]
    for (low, high), durations in trips.groupby(
        [endpoints.min(axis=1), endpoints.max(axis=1)]
    ).duration:
        travel_seconds[low, high] = travel_seconds[high, low] = median_low(durations)

    plan = rows(network.fleet_rebalancing_plan(spark, any_data))
    assert {row[0] for row in plan} <= set(trips.pickup_date)
    for day, daily_trips in trips.groupby("pickup_date"):
        flow = build_trip_matrix(daily_trips)
        residual_cost = travel_seconds.copy()
        for _, src, dst, taxis, link_seconds in (row for row in plan if row[0] == day):
            assert taxis > 0 and link_seconds == travel_seconds[src, dst]
            flow[src, dst] += taxis
            residual_cost[dst, src] = -link_seconds
        assert (flow.sum(0) == flow.sum(1)).all()
        assert floyd_warshall(residual_cost).diagonal().min() >= 0


def test_broadcast_travel_matrix_rejects_too_many_zones(spark):
    zones_df = spark.range(MAX_ZONES + 1).toDF("location_id")
    with pytest.raises(ValueError, match="zones"):
        broadcast_travel_matrix(make_links_df(spark, [(1, 2, 60)]), zones_df)


def maximum_matching_size(adjacency: list[list[int]]) -> int:
    """Return the maximum bipartite matching size for an adjacency list, using Kuhn's algorithm."""
    matches = {}

    def try_augment(node, visited):
        for neighbor in adjacency[node]:
            if neighbor not in visited:
                visited.add(neighbor)
                if neighbor not in matches or try_augment(matches[neighbor], visited):
                    matches[neighbor] = node
                    return True
        return False

    return sum(try_augment(node, set()) for node in range(len(adjacency)))


def shortest_time_matrix(times: np.ndarray) -> np.ndarray:
    np.fill_diagonal(times, 0)
    for via in range(len(times)):
        times = np.minimum(times, times[:, [via]] + times[via])
    return times


@pytest.mark.parametrize("seed", range(40))
def test_plan_moves_on_counts_gives_same_fleet_size_as_per_taxi_matching(seed):
    rng = np.random.default_rng(seed)
    supply, demand = (
        np.stack([rng.integers(6, size=25), rng.integers(40, size=25)]).repeat(
            taxis, axis=1
        )
        for taxis in rng.integers(1, 9, (2, 25))
    )
    travel_slots = shortest_time_matrix(
        rng.choice([1, 2, 5, 12, 25, np.inf, np.inf, np.inf], (6, 6))
    )
    net_supply = np.zeros((6, 40), dtype=int)
    np.add.at(net_supply, tuple(supply), 1)
    np.add.at(net_supply, tuple(demand), -1)

    initial_taxis, moves = plan_moves(net_supply.cumsum(axis=1), travel_slots)
    for src, slot, dst, taxis in moves:
        assert slot >= 0 and taxis > 0
        net_supply[src, slot] -= taxis
        net_supply[dst, slot + int(travel_slots[src, dst])] += taxis
    assert (
        initial_taxis.min() >= 0
        and (initial_taxis[:, None] + net_supply.cumsum(axis=1)).min() >= 0
    )
    is_feasible = (
        supply[1][:, None] + travel_slots[np.ix_(supply[0], demand[0])] <= demand[1]
    )
    matching_size = maximum_matching_size(
        [np.flatnonzero(row).tolist() for row in is_feasible]
    )
    assert initial_taxis.sum() == demand.shape[1] - matching_size


@pytest.mark.parametrize("block_size", [1, 25, 1000])
def test_chains_are_resolved_within_and_across_blocks(spark, block_size):
    id_offset = 2**60
    trips_df = spark.range(100).selectExpr(
        f"{id_offset} + id AS trip_id",
        f"IF(id < 3, NULL, {id_offset} + id - 3) AS earlier_id",
        "IF(id < 3, id + 1, NULL) AS shift_id",
        f"id DIV {block_size} AS block",
    )
    assert_same_rows(
        resolve_chains(trips_df),
        [(id_offset + n, n % 3 + 1, n // 3 + 1) for n in range(100)],
    )


def validate_schedule_and_count_shifts(
    schedule_df, trips: list[tuple], travel_times: dict
) -> dict:
    """Assert that each trip is in exactly one feasible shift, and return shift counts by date."""
    assignments = sorted(rows(schedule_df))
    assert Counter(row[3:7] for row in assignments) == Counter(trips)
    shifts = {}
    for day, shift_id, *fields in assignments:
        shifts.setdefault((day, shift_id), []).append(fields)
    fleet_sizes = Counter(day for day, _ in shifts)
    for (day, shift_id), shift_trips in shifts.items():
        assert 1 <= shift_id <= fleet_sizes[day] and {
            row[-1] for row in shift_trips
        } == {fleet_sizes[day]}
        assert [row[0] for row in shift_trips] == list(range(1, len(shift_trips) + 1))
        assert shift_trips[0][5:7] == [None, None]
        for (_, _, prev_dropoff, _, src, *_), (
            _,
            pickup,
            _,
            dst,
            _,
            travel_seconds,
            idle_seconds,
            _,
        ) in pairwise(shift_trips):
            assert (
                travel_seconds == (0 if src == dst else travel_times[src, dst])
                and idle_seconds >= 0
            )
            assert pickup.date() == day
            assert (pickup - prev_dropoff) // timedelta(
                seconds=1
            ) == travel_seconds + idle_seconds
    return dict(fleet_sizes)


def test_schedule_assigns_every_trip_to_feasible_shift(spark, any_data):
    trips = reference_valid_trips(any_data)
    schedule_df, travel_times_df, fleet_sizes_df = run_concurrently(
        spark,
        lambda: network.taxi_shift_schedule(spark, any_data),
        lambda: network.zone_shortest_travel_times(spark, any_data),
        lambda: network.daily_fleet_size(spark, any_data),
    )
    shift_counts = validate_schedule_and_count_shifts(
        schedule_df,
        list(zip(trips.pickup, trips.dropoff, trips.origin, trips.destination)),
        {row[:2]: row[2] for row in rows(travel_times_df)},
    )
    assert_same_rows(
        fleet_sizes_df.select("pickup_date", "fleet_size", "trip_count"),
        [
            (day, shift_counts[day], count)
            for day, count in Counter(trips.pickup_date).items()
        ],
    )


@pytest.mark.parametrize("slot_seconds, copies", [(1, 1), (60, 400)])
def test_fleet_size_is_minimal_for_slot_size_at_any_trip_volume(
    spark, slot_seconds, copies
):
    rng = random.Random(3)
    travel_matrix = shortest_time_matrix(
        np.random.default_rng(3).integers(60, 1500, (6, 6))
    ).tolist()
    travel_times = {
        (i + 1, j + 1): travel_matrix[i][j]
        for i in range(6)
        for j in range(6)
        if i != j
    }
    synthetic_trips = [
        make_trip(
            MONDAY + timedelta(minutes=rng.uniform(0, 90)), rng.uniform(0.01, 20), route
        )
        for route in rng.choices(list(travel_times), k=100)
    ] + [make_trip(route=(1, 2))] * 30
    trips = [
        (t[PICKUP], t[DROPOFF], t["pulocationid"], t["dolocationid"])
        for t in synthetic_trips
    ]
    slot_duration = timedelta(seconds=slot_seconds)
    feasible_successors = [
        [
            index
            for index, (pickup, _, dst, _) in enumerate(trips)
            if ceil((dropoff - MONDAY) / slot_duration)
            + ceil(travel_times.get((src, dst), 0) / slot_seconds)
            <= (pickup - MONDAY) // slot_duration
        ]
        for _, dropoff, _, src in trips
    ]
    # Replicating every trip N times scales the maximum matching, and so the minimum fleet, by exactly N.
    min_fleet_size = copies * (len(trips) - maximum_matching_size(feasible_successors))

    valid_df = make_silver_df(spark, synthetic_trips).selectExpr(
        "*", f"explode(sequence(1, {copies}))"
    )
    travel_times_df = make_links_df(
        spark, [(*pair, seconds) for pair, seconds in travel_times.items()]
    )
    assert (
        daily_fleet_size(valid_df, travel_times_df, slot_seconds).first().fleet_size
        == min_fleet_size
    )
    schedule_df = shift_schedule(valid_df, travel_times_df, slot_seconds)
    assert validate_schedule_and_count_shifts(
        schedule_df, trips * copies, travel_times
    ) == {MONDAY.date(): min_fleet_size}
