"""Readers for source tables, each stored as a file or directory at ``<data_dir>/<table>.parquet``.

``bronze_trips``     the current monthly trip file
``archive_trips``    historical monthly files with an older schema, identified by ``file_month``
``deliveries``       the delivery log of trip files uploaded by garages
``delivered_trips``  the trip records in those deliveries, linked by ``delivery_id``
``bronze_lookup``    the zone lookup
``lookup_lines``     a version of the zone file as unparsed CSV lines
``zone_revisions``   effective-dated zone changes
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.wallclock import Month
from meterlake.sources.trips import union_layouts, conform_trips, with_file_month


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_trips(
    spark: SparkSession, data_dir: str, table_name: str = "bronze_trips"
) -> DataFrame:
    """Read a raw trip table and conform it to the current schema."""
    return conform_trips(read_table(spark, data_dir, table_name))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_table(spark, data_dir, "bronze_lookup")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived trips, conformed to the current schema, with a ``file_month`` column."""
    return with_file_month(read_trips(spark, data_dir, "archive_trips"))


def read_all_months(
    spark: SparkSession, data_dir: str, current_month: Month
) -> DataFrame:
    """Union archived trips with the current file, whose ``file_month`` is ``current_month``."""
    return union_layouts(
        read_archive(spark, data_dir),
        with_file_month(read_trips(spark, data_dir), current_month),
    )
