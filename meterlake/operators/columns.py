"""Column-level profiling and schema drift reports for raw files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts, finite_or_null
from meterlake.functions.literals import sql_name, sql_string_literal
from meterlake.operators.order_stats import MEDIAN, order_statistics
from meterlake.schemas import REQUIRED_COLUMNS
from meterlake.sources.scratch import materialize

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOATING_TYPES = ("float", "double")


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Compute exact counts, min, max and lower median for each integer and floating-point column.

    Null, NaN and infinite values count as missing. Each column is scanned once to build a value
    histogram, from which all statistics are derived.
    """
    int_cols = [name for name, dtype in raw_df.dtypes if dtype in _INTEGER_TYPES]
    float_cols = [name for name, dtype in raw_df.dtypes if dtype in _FLOATING_TYPES]
    # Group integers before casting to double, where precision loss would merge large values.
    column_groups = (
        (0, [F.col(sql_name(name)) for name in int_cols]),
        (len(int_cols), [finite_or_null(sql_name(name)) for name in float_cols]),
    )
    histograms = (
        raw_df.select(F.posexplode(F.array(*cols)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .selectExpr(
            f"position + {offset} AS position", "double(value) AS value", "count"
        )
        for offset, cols in column_groups
        if cols
    )
    histogram_df = materialize(reduce(DataFrame.union, histograms), "column_values")

    stats_df = histogram_df.groupBy("position").agg(
        sum_counts("IF(value IS NULL, count, 0)").alias("missing_count"),
        sum_counts("IF(value = 0, count, 0)").alias("zero_count"),
        sum_counts("IF(value < 0, count, 0)").alias("negative_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    # Very narrow bands are cheap here because there is only one group per column.
    non_null_df = histogram_df.filter("value IS NOT NULL")
    medians_df = order_statistics(
        non_null_df, ["position"], "value", {"median_value": MEDIAN}, 1e-4
    )
    col_names = F.lit([name.lower() for name in int_cols + float_cols])
    count_cols = ["missing_count", "zero_count", "negative_count", "distinct_count"]
    return (
        raw_df.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(col_names).alias("position", "col_name"))
        .join(stats_df, "position", "left")
        .join(medians_df, "position", "left")
        .fillna(0, count_cols)
        .select("col_name", *count_cols, "min_value", "median_value", "max_value")
    )


def schema_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two schemas by name, reporting added, removed and retyped columns and null counts.

    ``required`` marks the columns needed to load trips.
    """
    drift = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .otherwise("same")
    )
    return (
        _describe_columns(old_df, "old")
        .join(_describe_columns(new_df, "new"), "col_name", "full")
        .select(
            "col_name",
            "old_type",
            "new_type",
            drift.alias("drift"),
            F.col("col_name").isin(*REQUIRED_COLUMNS).alias("required"),
            "old_nulls",
            "new_nulls",
        )
    )


def _describe_columns(df: DataFrame, prefix: str) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({sql_string_literal(name.lower())}, {sql_string_literal(dtype)}, count_if({sql_name(name)} IS NULL))"
        for name, dtype in df.dtypes
    )
    return (
        df.selectExpr(f"array({structs_sql}) AS columns")
        .select(F.inline("columns"))
        .toDF("col_name", f"{prefix}_type", f"{prefix}_nulls")
    )


def column_inventory(df: DataFrame) -> DataFrame:
    """List each column in schema order with its type and count of non-null, non-empty values."""
    struct_exprs = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        value_sql = (
            f"nullif({sql_name(name)}, '')" if dtype == "string" else sql_name(name)
        )
        metadata_sql = f"{sql_string_literal(name.lower())}, {position}, {sql_string_literal(dtype)}"
        struct_exprs.append(f"struct({metadata_sql}, count(*), count({value_sql}))")
    return (
        df.selectExpr(f"array({', '.join(struct_exprs)}) AS columns")
        .select(F.inline("columns"))
        .toDF("col_name", "position", "data_type", "row_count", "filled_count")
    )
