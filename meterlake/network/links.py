"""Links between zones, weighted by median travel time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.wallclock import whole_seconds
from meterlake.operators.order_stats import lower_median

ZONE_PAIR_KEYS = ("from_location_id", "to_location_id")


def _median_travel_times(
    silver: DataFrame, origin_expr: str, destination_expr: str
) -> DataFrame:
    trips = silver.filter("pulocationid <> dolocationid").select(
        F.expr(origin_expr), F.expr(destination_expr), whole_seconds()
    )
    return lower_median(
        trips.toDF(*ZONE_PAIR_KEYS, "seconds"), ZONE_PAIR_KEYS, "seconds"
    )


def directed_links(silver: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median ``seconds`` for each directed zone pair with at least ``min_trips`` trips."""
    links = _median_travel_times(silver, "pulocationid", "dolocationid")
    return links.filter(F.col("count") >= min_trips).selectExpr(
        *ZONE_PAIR_KEYS, "median AS seconds"
    )


def two_way_links(silver: DataFrame) -> DataFrame:
    """Return each observed zone pair in both directions, with the median ``seconds`` across both."""
    links = _median_travel_times(
        silver,
        "least(pulocationid, dolocationid)",
        "greatest(pulocationid, dolocationid)",
    )
    return links.selectExpr(
        "stack(2, from_location_id, to_location_id, to_location_id, from_location_id)",
        "median",
    ).toDF(*ZONE_PAIR_KEYS, "seconds")
