"""CSV readers and writers for the zone lookup and exported reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.literals import sql_schema
from meterlake.schemas import ZONE_COLUMNS

# RFC 4180. Spark's defaults would escape with backslashes, trim names and split at line breaks.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# For reads only. The null sentinel never occurs in real text, so an unquoted empty field is
# parsed as null and "" as an empty string.
EXACT_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\ufdd0"}


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header. Columns are matched by position, and empty fields are null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def scan_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV by position (ID, borough, zone, service zone), ignoring header names."""
    return (
        spark.read.schema(sql_schema(ZONE_COLUMNS))
        .options(**EXACT_CSV_OPTIONS)
        .csv(path)
    )


def export_csv(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a small report as a single fully quoted CSV file in ``output_dir/name``.

    Preserves row order and overwrites any existing export with the same name. Returns the report
    read back from the CSV.
    """
    path = f"{output_dir.rstrip('/')}/{name}"
    report.coalesce(1).write.mode("overwrite").options(
        **CSV_OPTIONS, quoteAll="true"
    ).csv(path)
    return scan_csv(report.sparkSession, path, report.schema)
