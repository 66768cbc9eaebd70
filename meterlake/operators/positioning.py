"""Fleet positioning reports: top zones per hour, airport traffic and route performance."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import exact_sum, money_sum, percent, round_half_up
from meterlake.functions.labels import is_airport_zone
from meterlake.functions.wallclock import day_type, whole_seconds
from meterlake.operators.gold import trip_totals, with_zone_names
from meterlake.operators.order_stats import MEDIAN, order_statistics
from meterlake.schemas import ROUTE
from meterlake.sources.scratch import materialize


def top_earning_zones(totals_df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top k zones by revenue in each group, breaking ties by lowest location id.

    Adds ``revenue``, rounded to cents, and a one-based ``position``.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("revenue"), "location_id")
    return (
        totals_df.withColumn("revenue", round_half_up(F.col("revenue_sum")))
        .withColumn("position", F.row_number().over(rank_window).cast("bigint"))
        .filter(F.col("position") <= k)
    )


def build_hourly_positioning_plan(
    silver: DataFrame, lookup: DataFrame, k: int = 15
) -> DataFrame:
    """Return the top k pickup zones by revenue for each weekday and weekend hour."""
    slot_keys = ("day_type", "pickup_hour")
    totals_df = trip_totals(
        silver, day_type(F.col("pickup_dow")), "pickup_hour", "pulocationid"
    )
    slot_trips = F.sum("trip_count").over(Window.partitionBy(*slot_keys))
    zones_df = with_zone_names(totals_df, lookup).withColumn(
        "pct_of_slot_trips", percent("trip_count", slot_trips)
    )
    return top_earning_zones(zones_df, slot_keys, k).select(
        *slot_keys,
        "position",
        "location_id",
        "borough",
        "zone",
        "trip_count",
        "revenue",
        "pct_of_slot_trips",
    )


def airport_share_by_hour(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Break down each hour's trips and revenue by direction: from airport, to airport or city."""
    airports_df = lookup.filter(is_airport_zone()).select("locationid").distinct()
    origins_df = airports_df.selectExpr(
        "locationid AS pulocationid", "TRUE AS from_airport"
    )
    destinations_df = airports_df.selectExpr(
        "locationid AS dolocationid", "TRUE AS to_airport"
    )
    flagged_df = silver.join(origins_df, "pulocationid", "left").join(
        destinations_df, "dolocationid", "left"
    )
    direction = (
        F.when(F.col("from_airport"), "from_airport")
        .when(F.col("to_airport"), "to_airport")
        .otherwise("city")
    )
    hour_trips = F.sum("trip_count").over(Window.partitionBy("pickup_hour"))
    hour_revenue = exact_sum("revenue_sum", over="PARTITION BY pickup_hour")
    return trip_totals(flagged_df, "pickup_hour", direction.alias("direction")).select(
        "pickup_hour",
        "direction",
        "trip_count",
        F.expr("revenue_sum / trip_count AS revenue_per_trip"),
        percent("trip_count", hour_trips).alias("pct_of_hour_trips"),
        percent("revenue_sum", hour_revenue).alias("pct_of_hour_revenue"),
    )


def route_performance(silver: DataFrame) -> DataFrame:
    """Build the origin-destination table of volume, revenue and exact median and p90 durations."""
    histogram_df = materialize(
        silver.groupBy(*ROUTE, whole_seconds().alias("seconds")).agg(
            F.count("*").alias("count"), exact_sum("total_amount").alias("revenue")
        ),
        "route_durations",
    )
    volumes_df = histogram_df.groupBy(*ROUTE).agg(
        F.sum("count").alias("trip_count"), money_sum("revenue").alias("total_revenue")
    )
    durations_df = order_statistics(
        histogram_df,
        ROUTE,
        "seconds",
        {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)},
    )
    return_trips_df = volumes_df.selectExpr(
        "dolocationid AS pulocationid",
        "pulocationid AS dolocationid",
        "trip_count AS return_trips",
    )
    origin_trips = F.sum("trip_count").over(Window.partitionBy("pulocationid"))
    return (
        volumes_df.join(durations_df, list(ROUTE))
        .join(return_trips_df, list(ROUTE), "left")
        .select(
            *ROUTE,
            "trip_count",
            percent("trip_count", origin_trips).alias("pct_of_origin_trips"),
            "total_revenue",
            "median_seconds",
            "p90_seconds",
            F.zeroifnull("return_trips").alias("return_trips"),
        )
    )
