"""Slowly changing zone dimension: the lookup holds initial versions and revisions add new ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import money_sum
from meterlake.schemas import PICKUP, ZONE_COLUMNS
from meterlake.sources.scratch import materialize

VERSION_COLUMNS = {
    **ZONE_COLUMNS,
    "revision_id": "bigint",
    "effective_at": "timestamp_ntz",
    "retired": "boolean",
}


def build_initial_versions(lookup: DataFrame) -> DataFrame:
    """Convert lookup rows to versions that have no revision id and precede every revision."""
    return lookup.selectExpr(
        *ZONE_COLUMNS,
        "CAST(NULL AS BIGINT) AS revision_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS effective_at",
        "FALSE AS retired",
    )


def get_latest_versions(
    versions: DataFrame, revisions: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the latest record per zone and ``group_cols`` across versions and revisions.

    Records are ranked by latest ``effective_at``, with ties broken by highest ``revision_id``.
    """
    recency_window = Window.partitionBy("locationid", *group_cols).orderBy(
        F.desc_nulls_last("effective_at"), F.desc_nulls_last("revision_id")
    )
    return (
        versions.unionByName(revisions.select(*VERSION_COLUMNS))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter("recency = 1")
        .drop("recency")
    )


def classify_zone_changes(zones: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add a ``change`` column: 'inserted', 'updated' or 'unchanged' relative to the lookup."""
    attributes = F.struct("borough", "zone", "service_zone")
    change = (
        F.when(F.isnull("original"), "inserted")
        .when(attributes.eqNullSafe(F.col("original")), "unchanged")
        .otherwise("updated")
    )
    baseline = lookup.select("locationid", attributes.alias("original"))
    return (
        zones.join(baseline, "locationid", "left")
        .withColumn("change", change)
        .drop("original")
    )


def zone_revenue_as_of(
    silver: DataFrame, lookup: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Aggregate trips and revenue by zone version, using a point-in-time join on pickup time.

    Validity intervals don't overlap, so a trip matches at most one version. Trips whose pickup zone
    was unknown or retired at the time are excluded.
    """
    version_window = Window.partitionBy("locationid").orderBy(
        F.asc_nulls_first("effective_at")
    )
    validity_intervals = materialize(
        get_latest_versions(build_initial_versions(lookup), revisions, "effective_at")
        .withColumn("replaced_at", F.lead("effective_at").over(version_window))
        .withColumn("version", F.row_number().over(version_window))
        .filter("NOT retired"),
        "zone_spans",
    )
    join_condition = F.expr(
        f"pulocationid = locationid AND (effective_at IS NULL OR effective_at <= {PICKUP}) "
        f"AND (replaced_at IS NULL OR {PICKUP} < replaced_at)"
    )
    return (
        silver.join(validity_intervals, join_condition)
        .groupBy("locationid", "version")
        .agg(
            F.count("*").alias("trip_count"),
            money_sum("total_amount").alias("total_revenue"),
        )
        .join(validity_intervals, ["locationid", "version"])
        .selectExpr(
            "locationid AS location_id",
            "revision_id",
            "borough",
            "zone",
            "trip_count",
            "total_revenue",
        )
    )
