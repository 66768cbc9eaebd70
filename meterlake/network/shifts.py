"""Assign each day's trips to shifts using the minimum number of taxis.

A taxi can serve a trip if it can reach the pickup from its last dropoff in time (Vazifeh et al.,
2018). Travel time within a zone is zero. A shift is one vehicle's day, with no length limit. Each
pickup date is planned independently, using the same algorithm and grid of time slots. Times are
rounded conservatively, so every shift is feasible and the fleet size is minimal for that grid.

Matching runs in Spark. Each zone is a FIFO queue: window functions number its arrivals and
departures, and the n-th departure is matched to the n-th arrival. The solver only decides how many
taxis must start in or move between zones to prevent queue underflow, using at most one count per
zone and slot.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts
from meterlake.functions.wallclock import exact_seconds, whole_seconds
from meterlake.network.chains import resolve_chains
from meterlake.network.daily import broadcast_travel_matrix, apply_plan_by_date
from meterlake.network.handovers import plan_moves
from meterlake.network.links import ZONE_PAIR_KEYS
from meterlake.operators.numbering import repeat_rows
from meterlake.schemas import DROPOFF, PICKUP, ROUTE
from meterlake.sources.scratch import materialize, temporary

SLOT_SECONDS = 60

_DAY_SECONDS = 86_400
# Maximum number of consecutive legs from one date to resolve in a single in-memory block.
_BLOCK_SIZE = 2_000_000
_QUEUE_KEYS = ("pickup_date", "location_id")

# A leg dequeues a taxi from its origin at due_slot and enqueues it at its destination at
# free_slot. It is a trip, an empty move, or a shift start, which consumes no taxi. The plan holds
# the last two types, with identical legs collapsed into one row with a taxi count.
_PLAN_SCHEMA = (
    "pickup_date date, pulocationid bigint, due_slot bigint, dolocationid bigint, "
    "free_slot bigint, taxis bigint, shift_id bigint, seconds bigint, trip_count bigint"
)


def daily_fleet_size(
    silver: DataFrame, travel_times: DataFrame, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Return the minimum fleet size, trip count and planned empty driving time for each date."""
    return (
        _plan_shifts(_with_slots(silver, slot_seconds), travel_times, slot_seconds)
        .groupBy("pickup_date")
        .agg(
            sum_counts("IF(shift_id IS NULL, 0, taxis)").alias("fleet_size"),
            F.max("trip_count").alias("trip_count"),
            sum_counts("taxis * seconds").alias("empty_drive_seconds"),
        )
    )


def shift_schedule(
    silver: DataFrame, travel_times: DataFrame, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Assign each trip a ``shift_id`` (1 to its date's ``fleet_size``) and a ``position`` in it.

    The gap since the shift's previous trip is split into ``empty_drive_seconds`` and
    ``idle_seconds``, both null for its first trip. ``travel_times`` must hold shortest-path times.
    """
    trips = _with_slots(silver, slot_seconds)
    plan = materialize(_plan_shifts(trips, travel_times, slot_seconds), "plan")
    planned_legs = repeat_rows(plan.drop("seconds", "trip_count"), "taxis")
    planned_legs = planned_legs.withColumn("shift_id", F.expr("shift_id + copy")).drop(
        "copy"
    )
    legs = trips.unionByName(planned_legs, allowMissingColumns=True)
    # Materialize to keep partition ids and row order stable. Each part is at most one task's input.
    ordering_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    with temporary(legs.withColumns(ordering_cols), "legs") as legs:
        linked_legs = materialize(_link_legs(legs), "linked_legs")
    chains = resolve_chains(
        linked_legs.select("trip_id", "earlier_id", "shift_id", "block")
    )

    shift_window = Window.partitionBy("pickup_date", "shift_id").orderBy("position")
    drive_times = travel_times.select(*ZONE_PAIR_KEYS, "seconds").toDF(
        "came_from", "pulocationid", "seconds"
    )
    starts_by_date = plan.where("shift_id IS NOT NULL").groupBy("pickup_date")
    drive_seconds = F.expr(
        "IF(free_at IS NULL, NULL, IF(came_from = pulocationid, 0, seconds))"
    )
    return (
        linked_legs.where(F.col(PICKUP).isNotNull())
        .drop("shift_id")
        .join(chains, "trip_id")
        .withColumns(
            {
                "position": F.row_number().over(shift_window).cast("bigint"),
                "free_at": F.lag(DROPOFF).over(shift_window),
                "came_from": F.coalesce(
                    F.lag("dolocationid").over(shift_window), "pulocationid"
                ),
            }
        )
        .join(drive_times, ["came_from", "pulocationid"], "left")
        .join(starts_by_date.agg(F.sum("taxis").alias("fleet_size")), "pickup_date")
        .select(
            "pickup_date",
            "shift_id",
            "position",
            PICKUP,
            DROPOFF,
            *ROUTE,
            drive_seconds.alias("empty_drive_seconds"),
            (whole_seconds("free_at", PICKUP) - drive_seconds).alias("idle_seconds"),
            "fleet_size",
        )
    )


def _with_slots(silver: DataFrame, slot_seconds: int) -> DataFrame:
    """Convert trips to legs, clamping dropoffs after the date's last slot to one overflow slot."""
    if slot_seconds < 1 or _DAY_SECONDS % slot_seconds:
        raise ValueError("a day must be a whole number of slots")
    day_start = "CAST(pickup_date AS TIMESTAMP_NTZ)"
    dropoff_seconds = F.least(
        F.ceil(exact_seconds(day_start, DROPOFF)).cast("bigint"), F.lit(_DAY_SECONDS)
    )
    return silver.select(
        "pickup_date",
        PICKUP,
        DROPOFF,
        *ROUTE,
        F.floor(whole_seconds(day_start, PICKUP) / slot_seconds).alias("due_slot"),
        F.ceil(dropoff_seconds / slot_seconds).alias("free_slot"),
    )


def _queue_counts(legs: DataFrame, *extra_keys: str) -> DataFrame:
    """Count arrivals (``given``) and departures (``taken``) by queue, slot and ``extra_keys``."""
    return (
        legs.selectExpr(
            "pickup_date",
            *extra_keys,
            "stack(2, dolocationid, free_slot, 1, 0, pulocationid, due_slot, 0, 1) "
            "AS (location_id, slot, given, taken)",
        )
        .groupBy(*_QUEUE_KEYS, "slot", *extra_keys)
        .agg(F.sum("given").alias("given"), F.sum("taken").alias("taken"))
    )


def _plan_shifts(
    trips: DataFrame, travel_times: DataFrame, slot_seconds: int
) -> DataFrame:
    """Plan each date from the running balance of dropoffs minus pickups in each zone."""
    balance = F.sum(F.expr("given - taken")).over(
        Window.partitionBy(*_QUEUE_KEYS).orderBy("slot")
    )
    slot_balances = _queue_counts(trips).select(
        *_QUEUE_KEYS, "slot", "taken", balance.alias("balance")
    )
    slot_balances = materialize(slot_balances, "cells")
    travel_bc = broadcast_travel_matrix(travel_times, slot_balances)
    return apply_plan_by_date(
        slot_balances,
        lambda day: _plan_day(day, slot_seconds, *travel_bc.value),
        _PLAN_SCHEMA,
        plan_moves,
    )


def _plan_day(
    day: pd.DataFrame, slot_seconds: int, zone_ids: np.ndarray, seconds: np.ndarray
) -> pd.DataFrame:
    num_slots = _DAY_SECONDS // slot_seconds
    grid = day.pivot(index="slot", columns="location_id", values="balance")
    balance = (
        grid.reindex(index=range(num_slots), columns=zone_ids)
        .ffill()
        .fillna(0)
        .to_numpy(np.int64)
        .T
    )
    drive = np.ceil(seconds / slot_seconds).clip(1)
    starting_taxis, moves = plan_moves(balance, drive)

    origin, slot, target, taxis = moves.T
    empty_moves = {
        "pulocationid": zone_ids[origin],
        "due_slot": slot,
        "dolocationid": zone_ids[target],
        "free_slot": slot + drive[origin, target],
        "taxis": taxis,
        "seconds": seconds[origin, target],
    }
    # Shift starts dequeue after the last slot, so they don't affect the matching of other legs.
    shift_starts = {
        "pulocationid": zone_ids,
        "due_slot": num_slots,
        "dolocationid": zone_ids,
        "free_slot": -1,
        "taxis": starting_taxis,
        "shift_id": starting_taxis.cumsum() - starting_taxis + 1,
    }
    legs = pd.concat(
        [
            pd.DataFrame(leg_data, dtype="Int64")
            for leg_data in (shift_starts, empty_moves)
        ]
    )
    plan = legs.assign(pickup_date=day.pickup_date.iloc[0], trip_count=day.taken.sum())
    return plan[plan.taxis > 0]


def _link_legs(legs: DataFrame) -> DataFrame:
    """Link each leg to the same taxi's previous leg using FIFO sequence numbers.

    A leg's arrival number in its destination queue is its ``trip_id``. Its departure number in its
    origin queue is its ``earlier_id``, which equals the previous leg's ``trip_id``.
    """
    counts = materialize(_queue_counts(legs, "part"), "queue_counts")

    def exclusive_cumsum(column: str, window: Window):
        return F.sum(column).over(window) - F.col(column)

    queue_window = Window.partitionBy(*_QUEUE_KEYS).orderBy("slot", "part")
    day_window = Window.partitionBy("pickup_date")
    # Allocate a disjoint id range to each date, and to each queue within that date.
    queue_end = F.sum(F.expr("given + taken")).over(day_window.orderBy("location_id"))
    base_id = (
        F.expr("shiftleft(bigint(unix_date(pickup_date)) + 1000000, 40)") - queue_end
    )
    offsets = counts.withColumn("first", base_id).select(
        *_QUEUE_KEYS,
        "slot",
        "part",
        (F.col("first") + exclusive_cumsum("given", queue_window)).alias("trip_id"),
        (F.col("first") + exclusive_cumsum("taken", queue_window)).alias("earlier_id"),
        exclusive_cumsum(
            "given", day_window.orderBy("slot", "location_id", "part")
        ).alias("legs_before"),
    )
    offsets = materialize(offsets, "turns")

    def add_sequence_numbers(
        df: DataFrame, zone_col: str, slot_col: str, *seq_cols: str
    ) -> DataFrame:
        join_keys = ["pickup_date", zone_col, slot_col, "part"]
        rank = F.row_number().over(Window.partitionBy(*join_keys).orderBy("place")) - 1
        start_offsets = offsets.select(*_QUEUE_KEYS, "slot", "part", *seq_cols).toDF(
            *join_keys, *seq_cols
        )
        ranked = df.withColumn("rank", rank).join(start_offsets, join_keys)
        return ranked.withColumns(
            {column: F.col(column) + F.col("rank") for column in seq_cols}
        )

    legs = add_sequence_numbers(
        legs, "dolocationid", "free_slot", "trip_id", "legs_before"
    )
    return add_sequence_numbers(
        legs, "pulocationid", "due_slot", "earlier_id"
    ).selectExpr(
        "pickup_date",
        PICKUP,
        DROPOFF,
        *ROUTE,
        "trip_id",
        "IF(shift_id IS NULL, earlier_id, NULL) AS earlier_id",
        "shift_id",
        f"xxhash64(pickup_date, legs_before DIV {_BLOCK_SIZE}) AS block",
    )
