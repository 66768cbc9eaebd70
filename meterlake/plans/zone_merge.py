"""Merge renames, inserts and deletes into the stored zone dimension."""

from pyspark.sql import DataFrame

from meterlake.operators.zone_history import (
    VERSION_COLUMNS,
    build_initial_versions,
    get_latest_versions,
)
from meterlake.schemas import ZONE_COLUMNS
from meterlake.sources.lake import Lake
from meterlake.sources.tables import Table

ZONES = Table("zones", "silver/zones", {**ZONE_COLUMNS, "revision_id": "bigint"})

# Keeps retired IDs as tombstones, so that a late-arriving older revision cannot restore them.
LATEST_ZONE_VERSIONS = Table(
    "latest_zone_versions", "silver/latest_zone_versions", VERSION_COLUMNS
)


def initialize_zone_table(lake: Lake, lookup: DataFrame) -> DataFrame:
    """Write the lookup as the zone dimension, discarding any previously merged revisions."""
    return _publish_active_zones(
        lake, lake.replace(LATEST_ZONE_VERSIONS, build_initial_versions(lookup))
    )


def merge_zone_revisions(lake: Lake, revisions: DataFrame) -> DataFrame:
    """Merge revisions and return the dimension. Idempotent and independent of order or batching."""
    versions = get_latest_versions(
        lake.read_for_update(LATEST_ZONE_VERSIONS), revisions
    )
    return _publish_active_zones(lake, lake.rewrite(LATEST_ZONE_VERSIONS, versions))


def _publish_active_zones(lake: Lake, versions: DataFrame) -> DataFrame:
    return lake.replace(ZONES, versions.filter("NOT retired"))
