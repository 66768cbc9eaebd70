"""Zone PageRank and expected revenue, modelling consecutive trips as a Markov chain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.exact import exact_sum
from meterlake.network.fixed_point import solve_fixed_point
from meterlake.operators.gold import trip_totals
from meterlake.schemas import ROUTE
from meterlake.sources.scratch import materialize


def _aggregate_routes(silver: DataFrame) -> DataFrame:
    """Return each route's trip count, revenue and transition probability (``chance``)."""
    origin_trips = F.sum("trip_count").over(Window.partitionBy("pulocationid"))
    routes = trip_totals(silver, *ROUTE).select(
        *ROUTE,
        "trip_count",
        "revenue_sum",
        (F.col("trip_count") / origin_trips).alias("chance"),
    )
    return materialize(routes, "routes")


def _aggregate_zones(routes: DataFrame) -> DataFrame:
    """Return the pickups, dropoffs and pickup revenue of each origin or destination zone."""
    return (
        routes.selectExpr(
            "stack(2, pulocationid, trip_count, 0L, revenue_sum, dolocationid, 0L, trip_count, 0D) "
            "AS (location_id, pickups, dropoffs, revenue)"
        )
        .groupBy("location_id")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            exact_sum("revenue").alias("revenue"),
        )
    )


def zone_flow_rank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank: its long-run share of visits by a taxi on a random walk.

    With probability ``damping`` the taxi takes a random trip from its zone. Otherwise, or if the
    zone has none, it teleports to a random zone. Teleports are uniform, so they only set the scale.
    """
    routes = _aggregate_routes(silver)
    in_edges = routes.selectExpr(
        "dolocationid AS location_id",
        "pulocationid AS input_id",
        f"chance * {damping} AS weight",
    )
    visits = solve_fixed_point(
        _aggregate_zones(routes).withColumn("base", F.lit(1.0)), in_edges
    )
    total_visits = F.sum("value").over(Window.partitionBy())
    return visits.select(
        "location_id",
        "pickups",
        "dropoffs",
        (F.col("value") / total_visits).alias("flow_share"),
    )


def zone_positioning_value(silver: DataFrame, discount: float = 0.8) -> DataFrame:
    """Compute the expected discounted revenue of the chain of trips starting in each zone.

    Each successive fare is discounted by ``discount``, and a zone without pickups ends the chain.
    A high first fare is worth less if the trip ends in a zone with little onward revenue.
    """
    routes = _aggregate_routes(silver)
    out_edges = routes.selectExpr(
        "pulocationid AS location_id",
        "dolocationid AS input_id",
        f"chance * {discount} AS weight",
    )
    zones = _aggregate_zones(routes).withColumn(
        "base", F.zeroifnull(F.try_divide("revenue", "pickups"))
    )
    return solve_fixed_point(zones, out_edges).selectExpr(
        "location_id", "pickups", "base AS first_trip_revenue", "value AS chain_value"
    )
