"""The three Gold aggregates of Silver: by hour, by pickup zone and by payment method.

The grouping keys have low cardinality, so partial aggregation reduces each task to a few hundred
rows before the shuffle, regardless of skew. Names are joined after aggregation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import exact_sum, percent, ratio, round_half_up
from meterlake.functions.labels import PAYMENT_LABELS, payment_label
from meterlake.functions.wallclock import iso_weekday

HOUR_KEYS = ("pickup_date", "pickup_hour")


def trip_totals(silver: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute counts and unrounded sums per group that roll up exactly to coarser totals or means.

    Unused sums are pruned from the query plan, along with their input columns.
    """
    return silver.groupBy(*keys).agg(
        F.count("*").alias("trip_count"),
        F.count("tip_amount").alias("tip_count"),
        exact_sum("fare_amount").alias("fare_sum"),
        exact_sum("tip_amount").alias("tip_sum"),
        exact_sum("total_amount").alias("revenue_sum"),
        exact_sum("trip_distance").alias("distance_sum"),
        F.expr("sum(rint(trip_minutes * 60)) AS seconds_sum"),
    )


def with_zone_names(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Rename ``pulocationid`` to ``location_id`` and join its ``borough`` and ``zone``."""
    zones_df = lookup.selectExpr("locationid AS location_id", "borough", "zone")
    return df.withColumnRenamed("pulocationid", "location_id").join(
        zones_df, "location_id", how
    )


def hourly_measures(totals_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the hourly table's columns from one row of totals per date and hour."""
    return totals_df.select(
        *HOUR_KEYS,
        iso_weekday("pickup_date").alias("pickup_dow"),
        "trip_count",
        ratio("fare_sum", "trip_count").alias("avg_fare"),
        ratio("distance_sum", "trip_count").alias("avg_distance"),
        ratio("seconds_sum", F.expr("60 * trip_count")).alias("avg_trip_minutes"),
        round_half_up(F.col("revenue_sum")).alias("total_revenue"),
        *extra_cols,
    )


def gold_hourly_demand(silver: DataFrame) -> DataFrame:
    """Aggregate trip counts, averages and revenue for each date and hour with at least one trip."""
    return hourly_measures(trip_totals(silver, *HOUR_KEYS))


def gold_zone_performance(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and averages per pickup zone, dropping zones not in the lookup.

    Lookup ids should be unique: an id listed twice yields two rows, each with all the zone's trips.
    """
    return with_zone_names(trip_totals(silver, "pulocationid"), lookup).select(
        "borough",
        "zone",
        "location_id",
        "trip_count",
        round_half_up(F.col("revenue_sum")).alias("total_revenue"),
        ratio("fare_sum", "trip_count").alias("avg_fare"),
        ratio("tip_sum", "tip_count").alias("avg_tip"),
        ratio("distance_sum", "trip_count").alias("avg_distance"),
        ratio("revenue_sum", "trip_count").alias("revenue_per_trip"),
    )


def gold_payment_analysis(
    silver: DataFrame, labels: Mapping[int, str] = PAYMENT_LABELS
) -> DataFrame:
    """Aggregate trips, fares and tips per payment type. Meters do not record cash tips."""
    total_trips = F.sum("trip_count").over(Window.partitionBy())
    return trip_totals(silver, "payment_type").select(
        "payment_type",
        payment_label(labels=labels).alias("payment_label"),
        "trip_count",
        percent("trip_count", total_trips, 2).alias("pct_of_trips"),
        ratio("fare_sum", "trip_count").alias("avg_fare"),
        ratio("tip_sum", "tip_count").alias("avg_tip"),
        percent("tip_sum", "fare_sum", 2).alias("tip_pct_of_fare"),
        round_half_up(F.col("revenue_sum")).alias("total_revenue"),
    )
