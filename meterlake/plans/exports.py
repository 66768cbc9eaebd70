"""Export the final reports from Gold as CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.exact import sum_counts, money_sum
from meterlake.functions.wallclock import Month
from meterlake.operators.demand import demand_by_hour
from meterlake.operators.payments import payment_summary
from meterlake.operators.zones import (
    borough_rollup,
    top_zones_by_revenue,
    top_zones_by_volume,
)
from meterlake.plans.refresh import get_refreshed_month
from meterlake.session import run_concurrently
from meterlake.sources.csv_files import export_csv
from meterlake.sources.lake import Lake
from meterlake.sources.tables import GOLD_HOURLY, GOLD_PAYMENTS, GOLD_ZONES


def export_reports(lake: Lake, output_dir: str) -> DataFrame:
    """Write five reports from the stored Gold tables to ``output_dir``, replacing earlier exports.

    Reads each file back and returns its row count, trips and revenue as control totals. Raises
    unless the lake's last refresh passed.
    """
    return export_gold(lake, output_dir, get_refreshed_month(lake))


def export_gold(lake: Lake, output_dir: str, month: Month) -> DataFrame:
    """Export the reports without the refresh check, for callers that just wrote the month's Gold."""
    hourly, zones, payments = map(lake.read, (GOLD_HOURLY, GOLD_ZONES, GOLD_PAYMENTS))

    def export(
        name: str,
        report: DataFrame,
        trips_col: str = "trip_count",
        revenue_col: str = "total_revenue",
    ) -> DataFrame:
        return export_csv(report, output_dir, name).agg(
            F.lit(name).alias("export_name"),
            F.count("*").alias("row_count"),
            sum_counts(trips_col).alias("trips"),
            money_sum(revenue_col).alias("revenue"),
        )

    totals = run_concurrently(
        lake.spark,
        partial(
            export, "demand_by_hour", demand_by_hour(hourly, month.days), "total_trips"
        ),
        partial(export, "payment_analysis", payment_summary(payments)),
        partial(export, "borough_rollup", borough_rollup(zones), "trips", "revenue"),
        partial(export, "top_zones_by_volume", top_zones_by_volume(zones)),
        partial(export, "top_zones_by_revenue", top_zones_by_revenue(zones)),
    )
    return reduce(DataFrame.union, totals)
