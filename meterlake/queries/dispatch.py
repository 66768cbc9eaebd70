"""Dispatch queries: taxi positioning, fleet sizing and wait times."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.operators import fleet, positioning
from meterlake.operators.rules import DEFAULT_MONTH
from meterlake.queries.inputs import load_silver
from meterlake.queries.shared_sql import TRIPS_CTE, ZONES_CTE, round_to_cents
from meterlake.sources.dataset import read_zones

_MOVEMENTS = f"""{TRIPS_CTE},
movements(location_id, moment, leaving, arriving) AS (
    SELECT origin, pickup, 1, 0 FROM valid
    UNION ALL SELECT destination, dropoff, 0, 1 FROM valid)"""


def hourly_positioning_plan(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the top 15 pickup zones by revenue for each weekday and weekend hour."""
    trips = load_silver(spark, data_dir, month)
    return positioning.build_hourly_positioning_plan(trips, read_zones(spark, data_dir))


HOURLY_POSITIONING_PLAN_SQL = f"""
WITH {ZONES_CTE}
SELECT day_type, pickup_hour,
    row_number() OVER (slot ORDER BY round(sum(total), 2) DESC, origin) AS "position",
    origin AS location_id, borough, zone, count(*) AS trip_count, {round_to_cents("sum(total)")} AS revenue,
    100 * count(*) / sum(count(*)) OVER slot AS pct_of_slot_trips
FROM named GROUP BY day_type, pickup_hour, origin, borough, zone
WINDOW slot AS (PARTITION BY day_type, pickup_hour) QUALIFY "position" <= 15
"""


def airport_share_by_hour(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return hourly trip and revenue shares for from-airport, to-airport and city trips."""
    trips = load_silver(spark, data_dir, month)
    return positioning.airport_share_by_hour(trips, read_zones(spark, data_dir))


AIRPORT_SHARE_BY_HOUR_SQL = f"""
WITH {TRIPS_CTE},
airports AS (SELECT locationid FROM bronze_lookup WHERE zone LIKE '%Airport%'),
directed AS (
    SELECT *, CASE WHEN origin IN (FROM airports) THEN 'from_airport'
        WHEN destination IN (FROM airports) THEN 'to_airport' ELSE 'city' END AS direction
    FROM valid)
SELECT pickup_hour, direction, count(*) AS trip_count,
    sum(total)::DOUBLE / count(*) AS revenue_per_trip,
    100 * count(*) / sum(count(*)) OVER same_hour AS pct_of_hour_trips,
    100 * sum(total)::DOUBLE / (sum(sum(total)) OVER same_hour)::DOUBLE AS pct_of_hour_revenue
FROM directed GROUP BY pickup_hour, direction WINDOW same_hour AS (PARTITION BY pickup_hour)
"""


def route_performance(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return volume, revenue, and median and p90 travel times per origin-destination pair."""
    return positioning.route_performance(load_silver(spark, data_dir, month))


ROUTE_PERFORMANCE_SQL = f"""
WITH {TRIPS_CTE},
routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS pct_of_origin_trips,
        {round_to_cents("sum(total)")} AS total_revenue,
        list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
        list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM valid GROUP BY pulocationid, dolocationid)
SELECT routes.*, coalesce(back.trip_count, 0) AS return_trips
FROM routes LEFT JOIN routes AS back
    ON back.pulocationid = routes.dolocationid AND back.dolocationid = routes.pulocationid
"""


def zone_net_flow(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return net inflow (dropoffs minus pickups) by zone, day type and hour of day."""
    return fleet.zone_net_flow(load_silver(spark, data_dir, month))


ZONE_NET_FLOW_SQL = f"""
WITH {_MOVEMENTS}
SELECT location_id, if(isodow(moment) > 5, 'Weekend', 'Weekday') AS day_type,
    hour(moment) AS hour_of_day, sum(leaving)::BIGINT AS pickups, sum(arriving)::BIGINT AS dropoffs,
    sum(arriving - leaving)::BIGINT AS net_inflow
FROM movements GROUP BY ALL
"""


def trips_in_progress(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the peak and average number of concurrent trips for each hour of the month."""
    return fleet.trips_in_progress(load_silver(spark, data_dir, month), month)


TRIPS_IN_PROGRESS_SQL = f"""
WITH {_MOVEMENTS},
changes(moment, change) AS (
    SELECT moment, leaving - arriving FROM movements
    UNION ALL SELECT unnest(
        generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01', INTERVAL 1 HOUR)), 0),
levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS under_way,
        lead(epoch_us(moment)) OVER (ORDER BY moment) - epoch_us(moment) AS lasting
    FROM changes GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at,
    sum(under_way * lasting) / 3600e6 AS avg_trips
FROM levels WHERE moment < TIMESTAMP '2025-02-01' GROUP BY ALL
"""


def zone_fleet_requirement(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the number of taxis each zone needs at midnight, assuming no empty repositioning."""
    return fleet.zone_fleet_requirement(load_silver(spark, data_dir, month))


ZONE_FLEET_REQUIREMENT_SQL = f"""
WITH {_MOVEMENTS},
deficits AS (
    SELECT *, sum(leaving - arriving) OVER (
        PARTITION BY location_id, moment::DATE ORDER BY moment) AS deficit
    FROM movements)
SELECT location_id, moment::DATE AS service_date, sum(leaving)::BIGINT AS pickups,
    sum(arriving)::BIGINT AS dropoffs, greatest(max(deficit), 0)::BIGINT AS taxis_needed,
    first(moment ORDER BY deficit DESC, moment) FILTER (deficit > 0) AS tightest_at
FROM deficits GROUP BY ALL
"""


def next_pickup_wait(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Summarize the wait between a dropoff and the next pickup in the same zone."""
    return fleet.next_pickup_wait(load_silver(spark, data_dir, month))


NEXT_PICKUP_WAIT_SQL = f"""
WITH {TRIPS_CTE},
waits AS (
    SELECT ended.destination, ended.dropoff,
        (epoch_us(started.pickup) - epoch_us(ended.dropoff)) // 1000000 AS wait
    FROM valid AS ended ASOF LEFT JOIN valid AS started
        ON started.origin = ended.destination AND ended.dropoff <= started.pickup)
SELECT destination AS location_id, hour(dropoff) AS dropoff_hour, count(*) AS dropoffs,
    count(wait) AS followed, count(*) FILTER (wait <= 300) AS within_5_minutes,
    avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL
"""
