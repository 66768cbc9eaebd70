"""Plan the empty moves between zones that minimise a day's fleet size, using only aggregate counts.

This is a minimum flow problem on a time-expanded network of zones and slots, so its size and
algorithm do not depend on the trip count. A greedy nearest-zone heuristic builds the initial plan.
Augmenting paths then reduce the fleet until none remain, which proves that the fleet is minimal.
"""

from collections import Counter

import numpy as np


def plan_moves(balance: np.ndarray, drive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting taxi count per zone and the moves as (origin, slot, target, taxis) rows.

    ``balance`` holds cumulative dropoffs minus pickups by zone and slot. ``drive`` holds the
    zone-to-zone travel times in whole slots, each at least 1.
    """
    num_slots = balance.shape[1]
    drive = np.minimum(drive, num_slots + 1).astype(np.int64)
    np.fill_diagonal(drive, num_slots + 1)
    waiting, moves = _build_greedy_plan(np.diff(balance, prepend=0), drive)
    # Capacity scaling: use high-capacity paths first so the path count barely grows with fleet size.
    for exponent in reversed(range(int(waiting[:, 0].max()).bit_length())):
        while (
            updated_moves := _reduce_fleet(waiting, moves, drive, 1 << exponent)
        ) is not None:
            moves = updated_moves
    return waiting[:, 0], moves.T


def _build_greedy_plan(
    net_inflow: np.ndarray, drive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an initial plan: taxis waiting per zone at each slot boundary, and the moves."""
    num_zones, num_slots = net_inflow.shape
    waiting, shift_starts = np.zeros((2, num_zones, num_slots + 1), np.int64)
    # Earliest slot in which a taxi can leave each zone without causing a later shortage there.
    available_from = np.zeros(num_zones, np.int64)
    moves = []
    for slot in range(num_slots):
        remaining = waiting[:, slot + 1]
        remaining[:] = waiting[:, slot] + net_inflow[:, slot]
        available_from[remaining <= 0] = slot + 1
        for zone in np.flatnonzero(remaining < 0):
            deficit, remaining[zone], departures = (
                -remaining[zone],
                0,
                slot - drive[:, zone],
            )
            while deficit and (feasible := available_from <= departures).any():
                origin = np.where(feasible, departures, -1).argmax()
                idle = waiting[origin, departures[origin] + 1 : slot + 2]
                taxis = min(deficit, surplus := idle.min())
                idle -= taxis
                deficit -= taxis
                moves.append((origin, departures[origin], zone, taxis))
                if taxis == surplus:
                    available_from[origin] = slot + 1 - idle[::-1].argmin()
            shift_starts[zone, slot] = deficit
    # Taxis that start later are equivalent to taxis that have been waiting since midnight.
    waiting += shift_starts[:, ::-1].cumsum(axis=1)[:, ::-1]
    return waiting, np.array(moves, np.int64).reshape(-1, 4).T.copy()


def _reduce_fleet(
    waiting: np.ndarray, moves: np.ndarray, drive: np.ndarray, min_flow: int
) -> np.ndarray | None:
    """Reduce the fleet along augmenting paths, reassigning work to taxis that end the day idle.

    Updates ``waiting`` in place and returns the new moves, or None if no path can carry
    ``min_flow`` taxis.
    """
    earliest, steps = _search_backwards(waiting, moves, drive, min_flow)
    if (earliest[-1] >= 0).all():
        return None
    added_flow = Counter()
    for start in np.flatnonzero(earliest[-1] < 0):
        zone, slot, flow, wait_updates, path = start, -1, waiting[start, 0], [], []
        while flow and zone >= 0:
            entry_slot, source, source_slot, cancel_idx = steps[
                (earliest[:, zone] <= slot).argmax()
            ][:, zone]
            wait_slice = waiting[
                zone, min(slot, entry_slot) + 1 : max(slot, entry_slot) + 1
            ]
            wait_updates.append((wait_slice, np.sign(slot - entry_slot)))
            path.append((cancel_idx, (source, source_slot, zone)))
            if slot < entry_slot:
                flow = min(flow, wait_slice.min())
            if cancel_idx >= 0:
                flow = min(flow, moves[3, cancel_idx])
            zone, slot = source, source_slot
        if not flow:
            continue
        for wait_slice, sign in wait_updates:
            wait_slice += sign * flow
        for cancel_idx, move in path[:-1]:
            if cancel_idx >= 0:
                moves[3, cancel_idx] -= flow
            else:
                added_flow[move] += flow
    new_moves = np.array(
        [(*move, flow) for move, flow in added_flow.items()], np.int64
    ).reshape(-1, 4)
    return np.hstack([moves.compress(moves[3] > 0, axis=1), new_moves.T])


def _search_backwards(
    waiting: np.ndarray, moves: np.ndarray, drive: np.ndarray, min_flow: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Find each zone's earliest slot with ``min_flow`` spare taxis, after 0, 1, 2... search steps.

    The search runs on the residual network. Spare taxis can make a new move or replace the taxis
    of an existing move, freeing those at its origin. If at least ``min_flow`` taxis were already
    waiting there, availability extends to an earlier slot; -1 means since midnight.
    Each step records how each zone was reached: the entry slot, the source zone and slot, and the
    index of the cancelled move, or -1 for a new move.
    """
    zones = np.arange(len(waiting))
    end = waiting.shape[1] - 1
    available_from = np.maximum.accumulate(
        np.where(waiting < min_flow, np.arange(end + 1), -1), axis=1
    )
    origins, departures, targets, taxis = moves
    arrivals = departures + drive[origins, targets]
    candidates = np.flatnonzero(taxis >= min_flow)
    earliest = [available_from[:, end]]
    steps = [np.tile([[end], [-1], [-1], [-1]], len(zones))]
    frontier = zones
    while len(frontier):
        current = earliest[-1]
        source = frontier[
            (current[frontier, None].clip(0) + drive[frontier]).argmin(axis=0)
        ]
        source_slot = current[source].clip(0)
        step = np.stack(
            [
                source_slot + drive[source, zones],
                source,
                source_slot,
                np.full_like(zones, -1),
            ]
        )
        candidates = candidates[departures[candidates] < current[origins[candidates]]]
        replaceable = candidates[arrivals[candidates] >= current[targets[candidates]]]
        np.minimum.at(step[0], origins[replaceable], departures[replaceable])
        best = replaceable[departures[replaceable] == step[0, origins[replaceable]]]
        step[1:, origins[best]] = targets[best], arrivals[best], best
        earliest.append(
            np.minimum(current, available_from[zones, step[0].clip(max=end)])
        )
        steps.append(step)
        frontier = np.flatnonzero(earliest[-1] < current)
    return np.array(earliest), steps
