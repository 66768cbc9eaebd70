"""Taxi demand reports built on the hourly Gold table, which has one row per date and hour."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts, money_sum, percent, ratio
from meterlake.functions.wallclock import WEEKEND, Month, day_type
from meterlake.operators.congestion import PRICING_START
from meterlake.operators.rules import DEFAULT_MONTH


def demand_by_hour(hourly_df: DataFrame, days: int = DEFAULT_MONTH.days) -> DataFrame:
    """Build the staffing curve: trips, revenue and mean trips over ``days`` days by hour of day."""
    return (
        hourly_df.groupBy("pickup_hour")
        .agg(
            F.sum("trip_count").alias("total_trips"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        .select(
            "pickup_hour",
            "total_trips",
            ratio("total_trips", F.lit(days), 0).alias("avg_trips_per_day"),
            "total_revenue",
            ratio("total_revenue", "total_trips").alias("revenue_per_trip"),
        )
        .orderBy("pickup_hour")
    )


def demand_by_hour_from_silver(silver: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by hour of day directly from Silver, to reconcile with Gold."""
    return (
        silver.groupBy("pickup_hour")
        .agg(
            F.count("*").alias("total_trips"),
            money_sum("total_amount").alias("total_revenue"),
        )
        .orderBy("pickup_hour")
    )


def hour_demand_rank(hourly_df: DataFrame) -> DataFrame:
    """Rank the hours of the day by descending trip count. Tied hours share a rank."""
    rank_window = Window.orderBy(F.desc("total_trips"))
    return (
        hourly_df.groupBy("pickup_hour")
        .agg(F.sum("trip_count").alias("total_trips"))
        .withColumn("demand_rank", F.rank().over(rank_window).cast("bigint"))
        .orderBy("demand_rank", "pickup_hour")
    )


def weekday_weekend_demand(
    hourly_df: DataFrame, weekend: Sequence[int] = WEEKEND
) -> DataFrame:
    """Return mean trips by day type and hour, excluding dates with no trips in that hour."""
    return (
        hourly_df.groupBy(day_type(F.col("pickup_dow"), weekend), "pickup_hour")
        .agg(ratio(F.sum("trip_count"), F.count("*"), 0).alias("avg_trips"))
        .orderBy("day_type", "pickup_hour")
    )


def period_labels(cutoff: date) -> tuple[str, str]:
    """Return labels for the parts of the month before and after congestion pricing starts."""
    month = Month.of(cutoff)
    return (
        f"Before congestion pricing ({month.name[:3]} 1-{cutoff.day - 1})",
        f"After congestion pricing ({month.name[:3]} {cutoff.day}-{month.days})",
    )


def period_comparison(
    hourly_df: DataFrame,
    cutoff: date = PRICING_START,
    labels: tuple[str, str] | None = None,
) -> DataFrame:
    """Compare daily trips and revenue per trip before ``cutoff`` with those on or after it."""
    before_label, after_label = labels or period_labels(cutoff)
    period = F.when(F.col("pickup_date") < cutoff, before_label).otherwise(after_label)
    return (
        hourly_df.groupBy(period.alias("period"))
        .agg(
            F.count_distinct("pickup_date").alias("days"),
            F.sum("trip_count").alias("trips"),
            money_sum("total_revenue").alias("revenue"),
        )
        .select(
            "period",
            "days",
            "trips",
            ratio("trips", "days", 0).alias("trips_per_day"),
            ratio("revenue", "trips").alias("revenue_per_trip"),
        )
    )


def peak_window_share(
    hourly_df: DataFrame, start_hour: int = 15, end_hour: int = 21
) -> DataFrame:
    """Return one row with the share of pickups from ``start_hour`` to ``end_hour``, inclusive."""
    return hourly_df.agg(
        sum_counts(
            f"IF(pickup_hour BETWEEN {start_hour} AND {end_hour}, trip_count, 0)"
        ).alias("trips"),
        sum_counts("trip_count").alias("total_trips"),
    ).withColumn("pct_of_trips", percent("trips", "total_trips", 2))


def peak_hours(demand_df: DataFrame) -> DataFrame:
    """Return one row with a staffing curve's peak hours by trip count and by revenue per trip.

    Ties go to the earlier hour.
    """
    return demand_df.selectExpr(
        "max_by(pickup_hour, struct(total_trips, -pickup_hour)) AS busiest_hour",
        "max(total_trips) AS busiest_trips",
        "max_by(pickup_hour, struct(revenue_per_trip, -pickup_hour)) AS best_yield_hour",
        "max(revenue_per_trip) AS best_revenue_per_trip",
    )
