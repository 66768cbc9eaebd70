"""Streaming queries, each run by replaying a stored table as a file stream."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.operators.rules import DEFAULT_MONTH, TripRules
from meterlake.queries.shared_sql import (
    VIOLATIONS_CTE,
    TRIPS_CTE,
    ZONES_CTE,
    round_to_cents,
)
from meterlake.schemas import REQUIRED_COLUMNS
from meterlake.sources.dataset import read_table, read_trips, read_zones
from meterlake.sources.lake import Lake
from meterlake.streaming import dedup, demand, routing
from meterlake.streaming.feed import replay


def _read_monthly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir).select(*REQUIRED_COLUMNS)


def stream_validate_split(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Route streamed trips to Silver or Rejected and aggregate the written rows by outcome."""
    lake = Lake.scratch(spark)
    feed_df = _read_monthly_feed(spark, data_dir)
    replay(
        feed_df, lambda df: routing.start_validation(df, lake, rules=TripRules(month))
    )
    return routing.validation_outcomes(lake)


VALIDATION_OUTCOMES_SQL = f"""
WITH {VIOLATIONS_CTE}
SELECT coalesce(faults[1], 'valid') AS outcome, count(*) AS records, {round_to_cents("sum(total)")} AS amount
FROM faulted GROUP BY ALL
"""


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Update hourly Gold from the trip stream and return the final table."""
    lake = Lake.scratch(spark)
    feed_df = _read_monthly_feed(spark, data_dir)
    replay(
        feed_df, lambda df: demand.start_hourly_demand(df, lake, rules=TripRules(month))
    )
    return lake.read_or_empty(demand.LIVE_HOURLY)


def stream_zone_leaderboard(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Maintain a daily leaderboard of the top 15 zones by revenue and return the final table."""
    lake = Lake.scratch(spark)
    zones_df = read_zones(spark, data_dir)
    replay(
        _read_monthly_feed(spark, data_dir),
        lambda df: demand.start_zone_leaderboard(
            df, lake, zones_df, rules=TripRules(month)
        ),
    )
    return lake.read_or_empty(demand.LEADERBOARD)


ZONE_LEADERBOARD_SQL = f"""
WITH {ZONES_CTE}
SELECT pickup_date,
    row_number() OVER (
        PARTITION BY pickup_date ORDER BY round(sum(total), 2) DESC, origin) AS "position",
    origin AS location_id, borough, zone, count(*) AS trip_count,
    {round_to_cents("sum(total)")} AS total_revenue
FROM named GROUP BY pickup_date, origin, borough, zone QUALIFY "position" <= 15
"""


def stream_zone_sliding_demand(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Aggregate zone demand in 1-hour windows sliding by 15 minutes and return the final table."""
    lake = Lake.scratch(spark)
    feed_df = _read_monthly_feed(spark, data_dir)
    replay(
        feed_df,
        lambda df: demand.start_sliding_demand(df, lake, rules=TripRules(month)),
    )
    return lake.read_or_empty(demand.SLIDING_DEMAND).drop(
        *demand.SLIDING_DEMAND.partition_by
    )


ZONE_SLIDING_DEMAND_SQL = f"""
WITH {TRIPS_CTE},
windowed AS (
    SELECT origin, total,
        time_bucket(INTERVAL 15 MINUTES, pickup) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM valid)
SELECT origin AS location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS trip_count, sum(total)::DOUBLE AS revenue
FROM windowed GROUP BY ALL
"""


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Sessionize each zone's pickups into busy periods and return the final table."""
    lake = Lake.scratch(spark)
    feed_df = _read_monthly_feed(spark, data_dir)
    replay(
        feed_df, lambda df: demand.start_busy_spells(df, lake, rules=TripRules(month))
    )
    return lake.read_or_empty(demand.BUSY_PERIODS)


ZONE_BUSY_SPELLS_SQL = f"""
WITH {TRIPS_CTE},
gaps AS (
    SELECT origin, pickup, total,
        pickup - lag(pickup) OVER (PARTITION BY origin ORDER BY pickup) AS gap
    FROM valid),
spells AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (
        PARTITION BY origin ORDER BY pickup) AS spell
    FROM gaps)
SELECT origin AS location_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
    count(*) AS trip_count, sum(total)::DOUBLE AS revenue
FROM spells GROUP BY origin, spell
"""


def stream_resent_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered trips in the stream and return the stored unique trips."""
    lake = Lake.scratch(spark)
    replay(
        read_trips(spark, data_dir, "delivered_trips"),
        lambda df: dedup.start_deduplication(df, lake),
    )
    return lake.read_or_empty(dedup.UNIQUE_TRIPS).drop(*dedup.METADATA_COLUMNS)


def stream_late_trip_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route trips arriving more than two days late separately and report lateness by vendor."""
    lake = Lake.scratch(spark)
    deliveries_df = read_table(spark, data_dir, "deliveries")
    replay(
        read_trips(spark, data_dir, "delivered_trips"),
        lambda df: routing.start_lateness_routing(df, lake, lambda: deliveries_df),
    )
    return routing.lateness_by_vendor(lake)


LATENESS_BY_VENDOR_SQL = """
SELECT vendorid, landed_at::DATE AS landed_date,
    CASE WHEN landed_at IS NULL OR tpep_dropoff_datetime IS NULL THEN 'undated'
        WHEN landed_at > tpep_dropoff_datetime + INTERVAL 48 HOURS THEN 'late'
        ELSE 'on_time' END AS lane,
    count(*) AS records, min(tpep_dropoff_datetime) AS oldest_dropoff
FROM delivered_trips LEFT JOIN deliveries USING (delivery_id) GROUP BY ALL
"""
