"""Demand queries: the hourly demand curve, peak hours and per-zone time series."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.operators import demand, series
from meterlake.operators.rules import DEFAULT_MONTH
from meterlake.queries.inputs import load_hourly_gold, load_silver, load_silver_history
from meterlake.queries.shared_sql import (
    ALL_MONTHS_CTE,
    TRIPS_CTE,
    round_to_cents,
    rounded_quotient,
)
from meterlake.sources.dataset import read_zones

_CURVE = f"""{TRIPS_CTE},
hourly AS (
    SELECT pickup_date, pickup_hour, count(*) AS n, round(sum(total), 2) AS earned
    FROM valid GROUP BY pickup_date, pickup_hour),
curve AS (
    SELECT pickup_hour, sum(n)::BIGINT AS total_trips,
        {rounded_quotient("sum(n)", "31::BIGINT", 0)} AS avg_trips_per_day,
        {round_to_cents("sum(earned)")} AS total_revenue,
        {rounded_quotient("sum(earned)", "sum(n)")} AS revenue_per_trip
    FROM hourly GROUP BY pickup_hour)"""


def demand_by_hour(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the month's trips and revenue by hour of day, for staffing decisions."""
    return demand.demand_by_hour(load_hourly_gold(spark, data_dir, month), month.days)


DEMAND_BY_HOUR_SQL = f"WITH {_CURVE} SELECT * FROM curve ORDER BY pickup_hour"


def demand_by_hour_from_silver(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compute hourly demand directly from Silver, as a cross-check for ``demand_by_hour``."""
    return demand.demand_by_hour_from_silver(load_silver(spark, data_dir, month))


DEMAND_BY_HOUR_FROM_SILVER_SQL = f"""
WITH {TRIPS_CTE}
SELECT pickup_hour, count(*) AS total_trips, {round_to_cents("sum(total)")} AS total_revenue
FROM valid GROUP BY ALL ORDER BY ALL
"""


def hour_demand_rank(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Rank the hours of the day by trip count, highest first."""
    return demand.hour_demand_rank(load_hourly_gold(spark, data_dir, month))


HOUR_DEMAND_RANK_SQL = f"""
WITH {_CURVE}
SELECT pickup_hour, total_trips,
    (SELECT 1 + count(*) FROM curve AS busier WHERE busier.total_trips > curve.total_trips)
        AS demand_rank
FROM curve ORDER BY demand_rank, pickup_hour
"""


def weekday_weekend_demand(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return average trips by hour of day for weekdays and weekends."""
    return demand.weekday_weekend_demand(load_hourly_gold(spark, data_dir, month))


WEEKDAY_WEEKEND_DEMAND_SQL = f"""
WITH {TRIPS_CTE}
SELECT day_type, pickup_hour, {rounded_quotient("count(*)", "count(DISTINCT pickup_date)", 0)} AS avg_trips
FROM valid GROUP BY ALL ORDER BY ALL
"""


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trips and revenue per trip before and after congestion pricing began."""
    return demand.period_comparison(load_hourly_gold(spark, data_dir))


PERIOD_COMPARISON_SQL = f"""
WITH {_CURVE},
periods(period, first_day, last_day) AS (VALUES
    ('Before congestion pricing (Jan 1-4)', 1, 4), ('After congestion pricing (Jan 5-31)', 5, 31))
SELECT period, count(DISTINCT pickup_date) AS days, sum(n)::BIGINT AS trips,
    {rounded_quotient("sum(n)", "count(DISTINCT pickup_date)", 0)} AS trips_per_day,
    {rounded_quotient("sum(earned)", "sum(n)")} AS revenue_per_trip
FROM hourly JOIN periods ON day(pickup_date) BETWEEN first_day AND last_day GROUP BY period
"""


def peak_window_share(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the share of trips that start from 15:00 to 21:59."""
    return demand.peak_window_share(load_hourly_gold(spark, data_dir, month))


PEAK_WINDOW_SHARE_SQL = f"""
WITH {TRIPS_CTE}
SELECT *, {rounded_quotient("100 * trips", "total_trips")} AS pct_of_trips FROM (
    SELECT count(*) FILTER (pickup_hour BETWEEN 15 AND 21) AS trips, count(*) AS total_trips
    FROM valid)
"""


def peak_hours(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the busiest hour of the day and the hour with the highest revenue per trip."""
    return demand.peak_hours(demand_by_hour(spark, data_dir, month))


PEAK_HOURS_SQL = f"""
WITH {_CURVE}
SELECT first(pickup_hour ORDER BY total_trips DESC, pickup_hour) AS busiest_hour,
    max(total_trips) AS busiest_trips,
    first(pickup_hour ORDER BY revenue_per_trip DESC, pickup_hour) AS best_yield_hour,
    max(revenue_per_trip) AS best_revenue_per_trip
FROM curve
"""


def zone_hour_demand_grid(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return a gap-filled hourly series per zone, with a rolling 24-hour sum and one-week lag."""
    trips = load_silver(spark, data_dir, month)
    return series.zone_hour_demand_grid(trips, read_zones(spark, data_dir), month)


ZONE_HOUR_DEMAND_GRID_SQL = f"""
WITH {TRIPS_CTE},
grid AS (
    SELECT locationid AS location_id,
        unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01', INTERVAL 1 HOUR)) AS hour_start
    FROM bronze_lookup WHERE locationid BETWEEN 1 AND 263),
filled AS (
    SELECT location_id, hour_start, count(origin) AS trip_count,
        coalesce(sum(total), 0)::DOUBLE AS revenue
    FROM grid LEFT JOIN valid ON origin = location_id AND date_trunc('hour', pickup) = hour_start
    GROUP BY location_id, hour_start)
SELECT *, (sum(trip_count) OVER (zone_hours ROWS 23 PRECEDING))::BIGINT AS trips_last_24h,
    lag(trip_count, 168) OVER zone_hours AS trips_week_before
FROM filled WINDOW zone_hours AS (PARTITION BY location_id ORDER BY hour_start)
"""


def zone_demand_spikes(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Flag the hours in which a zone's demand is far above its median baseline."""
    return series.zone_demand_spikes(load_silver(spark, data_dir, month), month)


ZONE_DEMAND_SPIKES_SQL = f"""
WITH {TRIPS_CTE},
counted AS (
    SELECT origin AS location_id, pickup_date, pickup_hour, count(*) AS n FROM valid GROUP BY ALL),
grid AS (
    SELECT *, DATE '2025-01-01' + unnest(range(31))::INT AS pickup_date
    FROM (SELECT DISTINCT location_id, pickup_hour FROM counted)),
centred AS (
    SELECT location_id, pickup_date, pickup_hour, coalesce(n, 0) AS trip_count,
        median(coalesce(n, 0)::DOUBLE) OVER (
            PARTITION BY location_id, pickup_hour, isodow(pickup_date) > 5) AS usual_trips
    FROM grid LEFT JOIN counted USING (location_id, pickup_date, pickup_hour)),
scaled AS (
    SELECT *, median(abs(trip_count - usual_trips)) OVER (
        PARTITION BY location_id, pickup_hour, isodow(pickup_date) > 5) AS spread
    FROM centred)
SELECT *, (trip_count - usual_trips) / greatest(spread, 1) AS score, score >= 5 AS is_spike
FROM scaled WHERE trip_count > 0
"""


def monthly_zone_trend(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return each zone's share of demand month over month."""
    return series.monthly_zone_trend(load_silver_history(spark, data_dir, month))


MONTHLY_ZONE_TREND_SQL = f"""
WITH {ALL_MONTHS_CTE},
shares AS (
    SELECT file_month, origin AS location_id, count(*) AS trip_count,
        sum(total)::DOUBLE / count(*) AS revenue_per_trip,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS pct_of_month
    FROM valid GROUP BY file_month, origin)
SELECT *,
    (SELECT sum(if(earlier.location_id = shares.location_id, earlier.pct_of_month, 0))
     FROM shares AS earlier
     WHERE earlier.file_month + INTERVAL 1 MONTH = shares.file_month) AS previous_pct,
    rank() OVER (PARTITION BY file_month ORDER BY trip_count DESC) AS volume_rank
FROM shares
"""
