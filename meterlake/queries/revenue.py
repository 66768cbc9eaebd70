"""Revenue queries covering zones, boroughs, airports, tips and the congestion fee."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.operators import congestion, payments, split, zones
from meterlake.operators.rules import DEFAULT_MONTH, TripRules
from meterlake.queries.inputs import load_silver, load_silver_history, load_zone_gold
from meterlake.queries.shared_sql import (
    ALL_MONTHS_CTE,
    TRIPS_CTE,
    ZONES_CTE,
    round_to_cents,
    decimal,
    rounded_quotient,
)
from meterlake.sources.dataset import read_trips, read_zones


def top_zones_by_volume(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the top 15 pickup zones by trip count."""
    return zones.top_zones_by_volume(load_zone_gold(spark, data_dir, month))


TOP_ZONES_BY_VOLUME_SQL = f"""
WITH {ZONES_CTE}
SELECT * EXCLUDE (location_id, earned, avg_distance)
FROM zones ORDER BY trip_count DESC, location_id LIMIT 15
"""


def top_zones_by_revenue(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the top 15 pickup zones by revenue."""
    return zones.top_zones_by_revenue(load_zone_gold(spark, data_dir, month))


TOP_ZONES_BY_REVENUE_SQL = f"""
WITH {ZONES_CTE}
SELECT borough, zone, total_revenue, trip_count, revenue_per_trip, avg_distance
FROM zones ORDER BY earned DESC, location_id LIMIT 15
"""


def revenue_concentration(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compute the revenue share of the top 5, 10, 20, 50 and 100 pickup zones."""
    return zones.revenue_concentration(load_zone_gold(spark, data_dir, month))


REVENUE_CONCENTRATION_SQL = f"""
WITH {ZONES_CTE},
cuts AS (
    SELECT row_number() OVER (ORDER BY earned DESC) AS zones_included,
        (SELECT sum(earned) FROM zones AS richer WHERE richer.earned >= zones.earned) AS included,
        (SELECT sum(earned) FROM zones) AS overall
    FROM zones QUALIFY zones_included IN (5, 10, 20, 50, 100))
SELECT zones_included, {rounded_quotient("100 * included", "overall", 1)} AS pct_of_total_revenue FROM cuts
"""


def borough_rollup(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Aggregate trip counts and revenue by pickup borough."""
    return zones.borough_rollup(load_zone_gold(spark, data_dir, month))


BOROUGH_ROLLUP_SQL = f"""
WITH {ZONES_CTE}
SELECT borough, sum(trip_count)::BIGINT AS trips, {round_to_cents("sum(earned)")} AS revenue,
    {rounded_quotient("sum(earned)", "sum(trip_count)")} AS revenue_per_trip
FROM zones GROUP BY ALL ORDER BY sum(trip_count) DESC, borough
"""


def airport_share(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compare the airport zones' share of trips with their share of revenue."""
    return zones.airport_share(load_zone_gold(spark, data_dir, month))


AIRPORT_SHARE_SQL = f"""
WITH {ZONES_CTE},
marked AS (SELECT *, if(zone LIKE '%Airport%', 1, 0) AS airport FROM zones)
SELECT coalesce(sum(airport * trip_count), 0)::BIGINT AS airport_trips,
    {round_to_cents("sum(airport * earned)")} AS airport_revenue,
    {rounded_quotient("100 * sum(airport * trip_count)", "sum(trip_count)")} AS pct_of_trips,
    {rounded_quotient("100 * sum(airport * earned)", "sum(earned)")} AS pct_of_revenue
FROM marked
"""


def zone_rank_gap(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compute the difference between each zone's volume rank and revenue rank."""
    return zones.zone_rank_gap(load_zone_gold(spark, data_dir, month))


ZONE_RANK_GAP_SQL = f"""
WITH {ZONES_CTE}
SELECT location_id, borough, zone, trip_count, total_revenue,
    rank() OVER (ORDER BY trip_count DESC) AS volume_rank,
    rank() OVER (ORDER BY earned DESC) AS revenue_rank, volume_rank - revenue_rank AS rank_gap
FROM zones
"""


def card_tips_by_zone(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the top 15 zones by card tip rate for each minimum card trip count (5000 and 10)."""
    return payments.card_tips_by_zone(
        load_silver(spark, data_dir, month),
        read_zones(spark, data_dir),
        min_trips=(5000, 10),
    )


CARD_TIPS_BY_ZONE_SQL = f"""
WITH {ZONES_CTE},
tipping AS (
    SELECT borough, zone, count(*) AS card_trips, {rounded_quotient("sum(tip)", "count(tip)")} AS avg_tip,
        {rounded_quotient("100 * sum(tip)", "sum(fare)")} AS tip_pct_of_fare
    FROM named WHERE payment_type = 1 GROUP BY ALL)
SELECT * FROM (SELECT unnest([5000, 10])::BIGINT AS min_trips, * FROM tipping)
WHERE card_trips >= min_trips
QUALIFY row_number() OVER (
    PARTITION BY min_trips ORDER BY tip_pct_of_fare DESC, borough, zone) <= 15
ORDER BY min_trips DESC, tip_pct_of_fare DESC, borough, zone
"""


def card_tip_distribution(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compute the distribution of card tip percentages in each borough."""
    silver_df = load_silver(spark, data_dir, month)
    return payments.card_tip_distribution(silver_df, read_zones(spark, data_dir))


CARD_TIP_DISTRIBUTION_SQL = f"""
WITH {ZONES_CTE},
tipped AS (
    SELECT borough, tip, {rounded_quotient("100 * tip", "fare")} AS pct
    FROM named WHERE payment_type = 1 AND tip IS NOT NULL),
banded AS (
    SELECT borough,
        if(tip > 0, list_max(list_filter(range(0, 55, 5), lambda b: b <= pct)), -1)::INT
            AS band_start
    FROM tipped)
SELECT borough, band_start, count(*) AS trip_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY borough) AS pct_of_borough,
    100 * sum(count(*)) OVER (PARTITION BY borough ORDER BY band_start)
        / sum(count(*)) OVER (PARTITION BY borough) AS cumulative_pct
FROM banded GROUP BY borough, band_start
"""


def revenue_cube(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Build a cube of trip counts, fares and revenue by borough, day type and payment method."""
    return payments.revenue_cube(
        load_silver(spark, data_dir, month), read_zones(spark, data_dir)
    )


REVENUE_CUBE_SQL = f"""
WITH {ZONES_CTE}
SELECT grouping(borough, day_type, payment_type)::INT AS rollup_level, borough, day_type,
    payment_type, count(*) AS trip_count, count(DISTINCT origin) AS pickup_zones,
    sum(fare)::DOUBLE / count(*) AS avg_fare, {round_to_cents("sum(total)")} AS total_revenue
FROM named GROUP BY CUBE (borough, day_type, payment_type) HAVING count(*) > 0
"""


def congestion_fee_by_borough(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Aggregate charged trips and congestion fees by date, pickup borough and dropoff borough."""
    valid_df = split.filter_valid_trips(read_trips(spark, data_dir), TripRules(month))
    return congestion.congestion_fee_by_borough(valid_df, read_zones(spark, data_dir))


CONGESTION_FEE_BY_BOROUGH_SQL = f"""
WITH {TRIPS_CTE},
charged AS (SELECT *, {decimal("cbd_congestion_fee")} AS fee FROM valid)
SELECT pickup_date, start_zone.borough AS pickup_borough, end_zone.borough AS dropoff_borough,
    count(*) AS trip_count, count(*) FILTER (fee > 0) AS charged_trips,
    coalesce(sum(fee) FILTER (fee > 0), 0)::DOUBLE AS fee_total,
    100 * fee_total / sum(total)::DOUBLE AS fee_pct_of_revenue
FROM charged
    LEFT JOIN bronze_lookup AS start_zone ON start_zone.locationid = origin
    LEFT JOIN bronze_lookup AS end_zone ON end_zone.locationid = destination
GROUP BY pickup_date, start_zone.borough, end_zone.borough
"""


def congestion_pricing_effect(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Estimate the fee's effect on speed in the priced area using difference-in-differences."""
    return congestion.congestion_pricing_effect(
        load_silver_history(spark, data_dir, month), read_zones(spark, data_dir)
    )


CONGESTION_PRICING_EFFECT_SQL = f"""
WITH {ALL_MONTHS_CTE},
speeds AS (
    SELECT pickup_hour, ln(trip_distance / (exact_duration / 3600)) AS log_speed,
        service_zone IS NOT DISTINCT FROM 'Core' AS core, pickup_date >= DATE '2025-01-05' AS priced
    FROM valid JOIN bronze_lookup ON origin = locationid)
SELECT pickup_hour, count(*) AS trip_count,
    avg(log_speed) FILTER (core AND NOT priced) AS core_before,
    avg(log_speed) FILTER (core AND priced) AS core_after,
    avg(log_speed) FILTER (NOT core AND NOT priced) AS other_before,
    avg(log_speed) FILTER (NOT core AND priced) AS other_after,
    core_after - core_before - other_after + other_before AS effect
FROM speeds GROUP BY pickup_hour
"""
