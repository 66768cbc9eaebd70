"""Fleet utilization, sizing and wait times, derived from pickup and dropoff events.

These metrics need time-ordered events, but the data is skewed: one zone may hold a third of them.
To avoid sorting a whole zone or day in one task, events are aggregated by timestamp and sorted
within short time blocks. Windows that span the full timeline see only one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts
from meterlake.functions.wallclock import (
    Month,
    day_type,
    exact_seconds,
    hour_start,
    iso_weekday,
    midnight_literal,
    period_number,
    whole_seconds,
)
from meterlake.operators.rules import DEFAULT_MONTH
from meterlake.schemas import DROPOFF, PICKUP
from meterlake.sources.scratch import materialize

# Both sizes divide an hour evenly, so no block crosses an hour or date boundary.
_ZONE_BLOCK_SECONDS = 600
_CITY_BLOCK_SECONDS = 60


def trip_events(silver: DataFrame) -> DataFrame:
    """Unpivot each trip into two (``location_id``, ``moment``, ``is_pickup``) rows in one scan."""
    return silver.selectExpr(
        f"stack(2, pulocationid, {PICKUP}, TRUE, dolocationid, {DROPOFF}, FALSE) "
        "AS (location_id, moment, is_pickup)"
    )


def _count_events(events_df: DataFrame, *keys: Column | str) -> DataFrame:
    return events_df.groupBy(*keys).agg(
        F.expr("count_if(is_pickup) AS pickups"),
        F.expr("count_if(NOT is_pickup) AS dropoffs"),
    )


def _count_zone_events(silver: DataFrame) -> DataFrame:
    event_counts_df = _count_events(trip_events(silver), "location_id", "moment")
    return event_counts_df.withColumn(
        "block", period_number("moment", _ZONE_BLOCK_SECONDS)
    )


def _first_peak_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the maximum ``balance`` and the earliest ``moment`` it occurs."""
    return (
        F.expr("max(balance) AS balance"),
        F.expr("min(struct(-balance, moment)).moment AS moment"),
    )


def _block_peaks(
    event_counts_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each block's peak running balance of pickups minus dropoffs, grouped by ``keys``.

    Returns one row per group and block with its ``pickups``, ``dropoffs``, any ``extra_aggs``, the
    maximum ``balance`` after any of its timestamps, and the first ``moment`` with that balance.
    """
    net_pickups = F.expr("pickups - dropoffs")
    block_window = Window.partitionBy(*keys, "block").orderBy("moment")
    opening_balance = (
        F.sum(net_pickups).over(Window.partitionBy(*keys).orderBy("block"))
        - net_pickups
    )
    return (
        event_counts_df.withColumn("balance", F.sum(net_pickups).over(block_window))
        .groupBy(*keys, "block")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            *_first_peak_aggregates(),
            *extra_aggs,
        )
        .withColumn("balance", F.col("balance") + opening_balance)
    )


def zone_net_flow(silver: DataFrame) -> DataFrame:
    """Return dropoffs minus pickups per zone, day type and hour, showing surplus or shortage."""
    return _count_events(
        trip_events(silver),
        "location_id",
        day_type(iso_weekday("moment")),
        F.hour("moment").cast("bigint").alias("hour_of_day"),
    ).withColumn("net_inflow", F.expr("dropoffs - pickups"))


def trips_in_progress(silver: DataFrame, month: Month = DEFAULT_MONTH) -> DataFrame:
    """Return the peak and mean number of concurrent trips for every hour of the month.

    A trip is in progress from its pickup (inclusive) to its dropoff (exclusive).
    """
    # A sentinel event (neither pickup nor dropoff) makes each hour report its carried-over trips.
    sentinels_df = silver.sparkSession.range(month.hours, numPartitions=1).select(
        hour_start(month.start, "id").alias("moment"), F.lit(None).cast("boolean")
    )
    events_df = (
        trip_events(silver)
        .filter(f"moment < {midnight_literal(month.end)}")
        .selectExpr(
            f"greatest(moment, {midnight_literal(month.start)}) AS moment", "is_pickup"
        )
        .union(sentinels_df)
    )
    event_counts_df = (
        _count_events(events_df, "moment")
        .withColumn("block", period_number("moment", _CITY_BLOCK_SECONDS))
        .withColumn("hour", period_number("moment", 3600, month.start))
        .withColumn("hour_start", hour_start(month.start, "hour"))
    )
    # Trips in progress at the end of an hour count as a full hour. Adjust by subtracting the
    # seconds from the start of the hour to each pickup and adding those to each dropoff.
    adjustment = F.expr("dropoffs - pickups") * exact_seconds("hour_start", "moment")
    blocks_df = _block_peaks(
        event_counts_df,
        (),
        F.min("hour_start").alias("hour_start"),
        F.sum(adjustment).alias("seconds"),
    )
    active_at_end = F.sum("net").over(Window.orderBy("hour_start"))
    return (
        blocks_df.groupBy("hour_start")
        .agg(
            *_first_peak_aggregates(),
            F.expr("sum(pickups - dropoffs) AS net"),
            F.sum("seconds").alias("seconds"),
        )
        .select(
            "hour_start",
            F.col("balance").alias("peak_trips"),
            F.col("moment").alias("peak_at"),
            ((active_at_end * 3600 + F.col("seconds")).cast("double") / 3600).alias(
                "avg_trips"
            ),
        )
    )


def zone_fleet_requirement(silver: DataFrame) -> DataFrame:
    """Compute the taxis each zone needs at midnight to serve a day's pickups without repositioning.

    This is the peak of cumulative pickups minus dropoffs; ``tightest_at`` is when it first occurs.
    """
    keys = ("location_id", "service_date")
    return (
        _block_peaks(
            _count_zone_events(silver).withColumn("service_date", F.to_date("moment")),
            keys,
        )
        .groupBy(*keys)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            *_first_peak_aggregates(),
        )
        .selectExpr(
            *keys,
            "pickups",
            "dropoffs",
            "greatest(balance, 0) AS taxis_needed",
            "IF(balance > 0, moment, NULL) AS tightest_at",
        )
    )


def next_pickup_wait(silver: DataFrame) -> DataFrame:
    """Summarize the wait from a dropoff to the zone's next pickup, per zone and hour of day.

    This is a forward as-of join with no time limit. Each block gets an extra row holding the
    earliest pickup in any later block, so blocks can be processed independently.
    """
    event_counts_df = materialize(_count_zone_events(silver), "zone_instants")
    earliest_pickup = F.min(F.expr("IF(pickups > 0, moment, NULL)"))
    later_blocks_window = (
        Window.partitionBy("location_id")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_df = (
        event_counts_df.groupBy("location_id", "block")
        .agg(earliest_pickup.alias("first_pickup"))
        .withColumn("moment", F.min("first_pickup").over(later_blocks_window))
        .selectExpr("location_id", "block", "moment", "1 AS pickups", "0 AS dropoffs")
    )
    forward_window = Window.partitionBy("location_id", "block").orderBy(
        F.desc("moment")
    )
    matched_dropoffs = sum_counts("IF(wait IS NULL, 0, dropoffs)")
    total_wait_seconds = F.expr("sum(double(wait) * dropoffs)")
    return (
        event_counts_df.unionByName(lookahead_df)
        .withColumn("next_pickup", earliest_pickup.over(forward_window))
        .filter("dropoffs > 0")
        .withColumn("wait", whole_seconds("moment", "next_pickup"))
        .groupBy("location_id", F.hour("moment").cast("bigint").alias("dropoff_hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            matched_dropoffs.alias("followed"),
            sum_counts("IF(wait <= 300, dropoffs, 0)").alias("within_5_minutes"),
            F.try_divide(total_wait_seconds, matched_dropoffs).alias(
                "avg_wait_seconds"
            ),
            F.max("wait").alias("max_wait_seconds"),
        )
    )
