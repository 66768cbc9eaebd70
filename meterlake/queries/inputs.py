"""Compute Silver and Gold from a data directory with the default rules, without storing them."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.operators.gold import gold_hourly_demand, gold_zone_performance
from meterlake.operators.rules import DEFAULT_MONTH, FILE_MONTH_RULES, TripRules
from meterlake.operators.split import silver_trips
from meterlake.sources.dataset import read_all_months, read_trips, read_zones


def load_silver(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the current month's valid trips."""
    return silver_trips(read_trips(spark, data_dir), TripRules(month))


def load_silver_history(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return valid trips for all months, each validated against its source file's month."""
    return silver_trips(read_all_months(spark, data_dir, month), FILE_MONTH_RULES)


def load_hourly_gold(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the current month's Gold aggregates by date and hour."""
    return gold_hourly_demand(load_silver(spark, data_dir, month))


def load_zone_gold(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Return the current month's Gold aggregates by pickup zone."""
    return gold_zone_performance(
        load_silver(spark, data_dir, month), read_zones(spark, data_dir)
    )
