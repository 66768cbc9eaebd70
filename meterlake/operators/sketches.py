"""Sketch-based aggregations of fares and routes, with documented error bounds."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.schemas import ROUTE

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB per daily sketch.
_REGISTER_BITS = 14


def zone_fare_percentiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per pickup zone and payment method.

    Each estimate is an observed fare with a rank error of at most ``trip_count / accuracy``. Tasks
    shuffle mergeable sketches, whose size is nearly independent of the number of trips.
    """
    return (
        silver.groupBy(F.col("pulocationid").alias("location_id"), "payment_type")
        .agg(
            F.count("*").alias("trip_count"),
            F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias(
                "fares"
            ),
        )
        .selectExpr(
            "location_id",
            "payment_type",
            "trip_count",
            "fares[0] AS p50_fare",
            "fares[1] AS p90_fare",
            "fares[2] AS p99_fare",
        )
    )


def build_daily_route_sketches(silver: DataFrame) -> DataFrame:
    """Return each date's trip count and HLL sketch of ``routes``, mergeable over any date range."""
    return (
        silver.groupBy("pickup_date", *ROUTE)
        .count()
        .groupBy("pickup_date")
        .agg(
            F.sum("count").alias("trip_count"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), _REGISTER_BITS).alias("routes"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and month-to-date distinct route counts."""
    date_window = Window.orderBy(F.unix_date("pickup_date"))

    def estimate(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("routes").over(window))

    return sketches.select(
        "pickup_date",
        "trip_count",
        F.hll_sketch_estimate("routes").alias("routes_day"),
        estimate(date_window.rangeBetween(-6, 0)).alias("routes_7_days"),
        estimate(date_window.partitionBy(F.trunc("pickup_date", "month"))).alias(
            "routes_to_date"
        ),
    )


def estimate_distinct_routes_between(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row estimating the distinct ``routes`` from ``start`` to ``end``, inclusive."""
    return sketches.filter(F.col("pickup_date").between(start, end)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes")
    )


def frequent_routes(silver: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of trips in an hour of the day.

    The counts are exact. Validation bounds route cardinality, so exact counting uses little memory
    and, unlike a sketch, supports whole-stage code generation.
    """
    return (
        silver.groupBy("pickup_hour", *ROUTE)
        .agg(F.count("*").alias("estimated_trips"))
        .withColumn(
            "hour_trips",
            F.sum("estimated_trips").over(Window.partitionBy("pickup_hour")),
        )
        .filter(F.expr("estimated_trips / hour_trips") >= min_share)
    )
