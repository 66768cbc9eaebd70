"""Reports over a refreshed lake. Reports built from Gold do not scan trip-level data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.operators import demand, payments, zones
from meterlake.plans.refresh import get_refreshed_month
from meterlake.sources.lake import Lake
from meterlake.sources.tables import GOLD_HOURLY, GOLD_PAYMENTS, GOLD_ZONES, SILVER


def _demand_by_hour(lake: Lake) -> DataFrame:
    return demand.demand_by_hour(lake.read(GOLD_HOURLY), get_refreshed_month(lake).days)


def _card_tips_by_zone(lake: Lake) -> DataFrame:
    zone_lookup = lake.read(GOLD_ZONES).selectExpr(
        "location_id AS locationid", "borough", "zone"
    )
    return payments.card_tips_by_zone(
        lake.read(SILVER), zone_lookup, min_trips=(5000, 10)
    )


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "demand_by_hour": _demand_by_hour,
    "peak_hours": lambda lake: demand.peak_hours(_demand_by_hour(lake)),
    "hour_demand_rank": lambda lake: demand.hour_demand_rank(lake.read(GOLD_HOURLY)),
    "weekday_weekend_demand": lambda lake: demand.weekday_weekend_demand(
        lake.read(GOLD_HOURLY)
    ),
    "period_comparison": lambda lake: demand.period_comparison(lake.read(GOLD_HOURLY)),
    "peak_window_share": lambda lake: demand.peak_window_share(lake.read(GOLD_HOURLY)),
    "top_zones_by_volume": lambda lake: zones.top_zones_by_volume(
        lake.read(GOLD_ZONES)
    ),
    "top_zones_by_revenue": lambda lake: zones.top_zones_by_revenue(
        lake.read(GOLD_ZONES)
    ),
    "revenue_concentration": lambda lake: zones.revenue_concentration(
        lake.read(GOLD_ZONES)
    ),
    "borough_rollup": lambda lake: zones.borough_rollup(lake.read(GOLD_ZONES)),
    "airport_share": lambda lake: zones.airport_share(lake.read(GOLD_ZONES)),
    "zone_rank_gap": lambda lake: zones.zone_rank_gap(lake.read(GOLD_ZONES)),
    "gold_payment_analysis": lambda lake: payments.payment_summary(
        lake.read(GOLD_PAYMENTS)
    ),
    "card_tips_by_zone": _card_tips_by_zone,
    "demand_by_hour_from_silver": lambda lake: demand.demand_by_hour_from_silver(
        lake.read(SILVER)
    ),
}


def report(lake: Lake, name: str) -> DataFrame:
    """Return the named query's result from the lake. Raises unless the last refresh passed."""
    get_refreshed_month(lake)
    return REPORTS[name](lake)
