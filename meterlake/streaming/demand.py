"""Streaming aggregations over valid trips.

None uses a watermark, so late trips are never dropped. State is still bounded because validation
accepts only a single month and a fixed range of zones. Use a separate lake for each month.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.gold import gold_hourly_demand, trip_totals, with_zone_names
from meterlake.operators.positioning import top_earning_zones
from meterlake.operators.rules import DEFAULT_RULES, TripRules
from meterlake.operators.split import silver_trips
from meterlake.schemas import PICKUP
from meterlake.session import overridden
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached
from meterlake.sources.tables import GOLD_HOURLY, Table
from meterlake.streaming.feed import start_job

LIVE_HOURLY = GOLD_HOURLY.variant("live")
LEADERBOARD = Table(
    "zone_leaderboard",
    "gold/zone_leaderboard",
    {
        "pickup_date": "date",
        "position": "bigint",
        "location_id": "bigint",
        "borough": "string",
        "zone": "string",
        "trip_count": "bigint",
        "total_revenue": "double",
    },
)
SLIDING_DEMAND = Table(
    "zone_sliding_demand",
    "gold/zone_sliding_demand",
    {
        "location_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "trip_count": "bigint",
        "revenue": "double",
        "week_start": "date",
    },
    partition_by=("week_start",),
)
BUSY_PERIODS = Table(
    "zone_busy_spells",
    "gold/zone_busy_spells",
    {
        "location_id": "bigint",
        "first_pickup": "timestamp_ntz",
        "last_pickup": "timestamp_ntz",
        "trip_count": "bigint",
        "revenue": "double",
    },
)


def _start_aggregate(
    totals: DataFrame,
    write_batch: Callable[[DataFrame], object],
    lake: Lake,
    name: str,
    every: str | None,
    output_mode: str = "complete",
) -> StreamingQuery:
    spark = totals.sparkSession
    conf = {
        # Each state store commits a file per batch, so cap the partition count for bounded state.
        "spark.sql.shuffle.partitions": str(
            min(spark.sparkContext.defaultParallelism, 64)
        ),
        # Merge sessions within each input partition so that skewed zones shuffle only a few rows.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    # A streaming query retains the configuration it was started with.
    with overridden(spark, conf):
        return start_job(
            totals,
            lambda batch_df, _: write_batch(batch_df),
            lake,
            name,
            every,
            output_mode,
        )


def start_hourly_demand(
    trips: DataFrame,
    lake: Lake,
    rules: TripRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the hourly Gold aggregate of all trips received so far in ``LIVE_HOURLY``."""
    write_batch = partial(lake.replace, LIVE_HOURLY)
    hourly = gold_hourly_demand(silver_trips(trips, rules))
    return _start_aggregate(hourly, write_batch, lake, "hourly_demand", every)


def start_zone_leaderboard(
    trips: DataFrame,
    lake: Lake,
    lookup: DataFrame,
    k: int = 15,
    rules: TripRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` zones by revenue for each date in ``LEADERBOARD``.

    State is kept for every zone, so a zone that re-enters the top ``k`` has its full totals.
    """

    def write_batch(totals: DataFrame) -> None:
        with cached(totals):
            # Force a full read to commit state. A join to an empty lookup could skip the read.
            totals.count()
            leaderboard = top_earning_zones(
                with_zone_names(totals, lookup), ["pickup_date"], k
            )
            lake.replace(
                LEADERBOARD, leaderboard.withColumnRenamed("revenue", "total_revenue")
            )

    totals = trip_totals(
        silver_trips(trips, rules), "pickup_date", "pulocationid"
    ).select("pickup_date", "pulocationid", "trip_count", "revenue_sum")
    return _start_aggregate(totals, write_batch, lake, "zone_leaderboard", every)


def start_sliding_demand(
    trips: DataFrame,
    lake: Lake,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    rules: TripRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain trip counts and revenue per pickup zone and sliding window in ``SLIDING_DEMAND``.

    Each batch upserts the windows it changed, rewriting only the affected week partitions.
    """

    def upsert_batch(updates: DataFrame) -> None:
        with cached(updates):
            partitions = [
                row.asDict()
                for row in updates.select("week_start").distinct().collect()
            ]
            existing = lake.read_for_update(SLIDING_DEMAND, partitions)
            unchanged = existing.join(updates, ["location_id", "window_start"], "anti")
            merged = updates.unionByName(unchanged).repartition("week_start")
            lake.rewrite(SLIDING_DEMAND, merged, partitions)

    window_totals = trip_totals(
        silver_trips(trips, rules), "pulocationid", F.window(PICKUP, length, slide)
    ).selectExpr(
        "pulocationid AS location_id",
        "window.start AS window_start",
        "window.end AS window_end",
        "trip_count",
        "revenue_sum AS revenue",
        "trunc(CAST(window.start AS DATE), 'week') AS week_start",
    )
    return _start_aggregate(
        window_totals, upsert_batch, lake, "sliding_demand", every, "update"
    )


def start_busy_spells(
    trips: DataFrame,
    lake: Lake,
    gap_minutes: int = 10,
    rules: TripRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-zone sessions of pickups at most ``gap_minutes`` apart in ``BUSY_PERIODS``.

    Busy periods are session windows, so a late trip that bridges two sessions merges them.
    """
    session_window = F.session_window(PICKUP, f"{gap_minutes} minutes")
    sessions = trip_totals(
        silver_trips(trips, rules), "pulocationid", session_window
    ).selectExpr(
        "pulocationid AS location_id",
        "session_window.start AS first_pickup",
        f"session_window.end - INTERVAL {gap_minutes} MINUTES AS last_pickup",
        "trip_count",
        "revenue_sum AS revenue",
    )
    return _start_aggregate(
        sessions, partial(lake.replace, BUSY_PERIODS), lake, "busy_spells", every
    )
