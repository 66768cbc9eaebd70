"""Read trip files and normalize their schemas, which drift over the years."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.wallclock import Month
from meterlake.schemas import REQUIRED_COLUMNS, TRIP_COLUMNS
from meterlake.sources.layouts import parquet_layouts


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since publishers change the casing between files."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def conform_trips(raw_trips: DataFrame) -> DataFrame:
    """Conform trips to the current schema without dropping any rows.

    Columns are matched by name, ignoring case. Missing optional columns are filled with nulls and
    unknown columns pass through. Values that don't fit the target type become null, so a passenger
    count of 1.5 becomes null rather than 1.
    """
    trips = lowercase_column_names(raw_trips)
    source_types = dict(trips.dtypes)
    missing = [name for name in REQUIRED_COLUMNS if name not in source_types]
    if missing:
        raise ValueError(f"the trips lack required columns: {', '.join(missing)}")
    casts = {
        name: F.expr(build_cast_sql(name, source_types.get(name), target_type))
        for name, target_type in TRIP_COLUMNS.items()
        if source_types.get(name) != target_type
    }
    return trips.withColumns(casts) if casts else trips


def build_cast_sql(column: str, source_type: str | None, target_type: str) -> str:
    """Build SQL to cast a column to ``target_type``. ``source_type`` is None if it is missing."""
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    cast_sql = f"try_cast({column} AS {target_type})"
    if target_type == "bigint" and source_type.startswith(
        ("double", "float", "decimal")
    ):
        # A plain cast would truncate fractions and clamp 2**63 to the maximum bigint.
        return f"IF({column} = rint({column}) AND {column} < power(2, 63), {cast_sql}, NULL)"
    return cast_sql


def scan_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Read trips from Parquet files and directories that may have different schemas."""
    layouts = (layout for path in paths for layout in parquet_layouts(spark, path))
    return union_layouts(*(conform_trips(layout.rows) for layout in layouts))


def union_layouts(*trip_dfs: DataFrame) -> DataFrame:
    """Union conformed trip DataFrames by name, allowing their extra columns to differ."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), trip_dfs
    )


def with_file_month(trips: DataFrame, month: Month | None = None) -> DataFrame:
    """Set ``file_month`` to the first day of ``month``, defaulting to the column's own month."""
    month_start = F.lit(month.start) if month else F.trunc("file_month", "month")
    return trips.withColumn("file_month", month_start)
