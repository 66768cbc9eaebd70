"""Sketch and sampling queries for exploring trips without repeated full scans."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.operators import sampling, sketches, split
from meterlake.operators.rules import DEFAULT_MONTH, TripRules
from meterlake.queries.inputs import load_silver
from meterlake.queries.shared_sql import TRIPS_CTE
from meterlake.sources.dataset import read_table
from meterlake.sources.lake import Lake
from meterlake.sources.tables import ROUTE_SKETCHES
from meterlake.sources.trips import conform_trips


def approx_zone_fare_percentiles(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Estimate median and upper-percentile fares per pickup zone and payment method."""
    return sketches.zone_fare_percentiles(load_silver(spark, data_dir, month))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct routes by day, week and month."""
    sketches_df = sketches.build_daily_route_sketches(
        load_silver(spark, data_dir, month)
    )
    return sketches.estimate_distinct_routes(
        Lake.scratch(spark).replace(ROUTE_SKETCHES, sketches_df)
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the routes that account for at least 0.5% of the trips in a pickup hour."""
    return sketches.frequent_routes(load_silver(spark, data_dir, month))


FREQUENT_ROUTES_SQL = f"""
WITH {TRIPS_CTE}
SELECT pickup_hour, pulocationid, dolocationid, count(*) AS estimated_trips,
    (sum(count(*)) OVER (PARTITION BY pickup_hour))::BIGINT AS hour_trips
FROM valid GROUP BY pickup_hour, pulocationid, dolocationid
QUALIFY 200 * estimated_trips >= hour_trips
"""


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return a weighted 1% stratified sample that covers every pickup zone."""
    row_id_expr = "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
    bronze_df = conform_trips(
        read_table(spark, data_dir, "bronze_trips").selectExpr("*", row_id_expr)
    )
    silver_df = split.silver_trips(bronze_df, TripRules(month), keep=["place"])
    return sampling.stratified_sample(silver_df, row_id="place")
