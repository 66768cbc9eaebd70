"""Zone network queries: flows, travel times, districts, fleet rebalancing and shift scheduling."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.network import districts, flows, links, paths, rebalancing, shifts
from meterlake.operators.rules import DEFAULT_MONTH
from meterlake.queries.inputs import load_silver


def zone_flow_rank(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Rank zones by their long-run share of taxis in a random walk over passenger flows."""
    return flows.zone_flow_rank(load_silver(spark, data_dir, month))


def zone_positioning_value(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Estimate the cumulative value of successive fares starting from each zone."""
    return flows.zone_positioning_value(load_silver(spark, data_dir, month))


def zone_shortest_travel_times(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compute all-pairs shortest travel times over zone links with at least three trips."""
    return paths.shortest_travel_times(
        links.directed_links(load_silver(spark, data_dir, month))
    )


def zone_dispatch_districts(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Group zones into dispatch districts to maximize intra-district traffic."""
    return districts.dispatch_districts(load_silver(spark, data_dir, month))


def fleet_rebalancing_plan(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Plan daily minimum-cost moves of empty taxis from surplus zones to deficit zones."""
    return rebalancing.rebalancing_plan(load_silver(spark, data_dir, month))


def taxi_shift_schedule(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Assign each trip a shift and a position within it, using the minimum fleet for its day."""
    travel_times_df = zone_shortest_travel_times(spark, data_dir, month)
    return shifts.shift_schedule(load_silver(spark, data_dir, month), travel_times_df)


def daily_fleet_size(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Compute daily minimum fleet size and deadheading without the cost of assigning each trip."""
    travel_times_df = zone_shortest_travel_times(spark, data_dir, month)
    return shifts.daily_fleet_size(load_silver(spark, data_dir, month), travel_times_df)
