"""Trip file deliveries from garages. A new delivery supersedes any with the same file name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, breaking ties by highest id.

    Spark applies the filter map-side before the shuffle, so frequently resent files cause no skew.
    """
    recency_window = Window.partitionBy("file_name").orderBy(
        F.desc("landed_at"), F.desc("delivery_id")
    )
    return (
        deliveries_df.withColumn("recency", F.row_number().over(recency_window))
        .filter("recency = 1")
        .drop("recency")
    )


def reconcile_row_counts(deliveries_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Compare landed and declared row counts for every delivery in either table."""
    landed_counts_df = trips_df.groupBy("delivery_id").agg(
        F.count("*").alias("landed_rows")
    )
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("declared_rows"), "undeclared")
        .when(F.expr("landed_rows < declared_rows"), "short")
        .when(F.expr("landed_rows > declared_rows"), "over")
        .otherwise("match")
    )
    return (
        deliveries_df.selectExpr(
            "delivery_id", "file_name", "declared_rows", "TRUE AS listed"
        )
        .join(landed_counts_df, "delivery_id", "full")
        .fillna(0, "landed_rows")
        .withColumn("difference", F.try_subtract("landed_rows", "declared_rows"))
        .withColumn("status", status)
        .drop("listed")
    )


def filter_by_id_range(trips_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Filter trips to the inclusive range of delivery ids spanned by ``deliveries_df``.

    Ids roughly follow arrival order, so Parquet predicate pushdown skips most already loaded data.
    """
    min_id, max_id = deliveries_df.agg(
        F.min("delivery_id"), F.max("delivery_id")
    ).first()
    return trips_df.filter(F.col("delivery_id").between(min_id, max_id))
