"""Check that each query with a reference SQL statement matches that statement's DuckDB result."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.queries import lake, streams, summaries
from meterlake.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_duckdb, rows

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {
    "stream_validate_split": streams.VALIDATION_OUTCOMES_SQL,
    "stream_hourly_demand": lake.GOLD_HOURLY_DEMAND_SQL,
    "stream_zone_leaderboard": streams.ZONE_LEADERBOARD_SQL,
    "stream_zone_sliding_demand": streams.ZONE_SLIDING_DEMAND_SQL,
    "stream_zone_busy_spells": streams.ZONE_BUSY_SPELLS_SQL,
    "stream_late_trip_routing": streams.LATENESS_BY_VENDOR_SQL,
    "approx_frequent_routes": summaries.FREQUENT_ROUTES_SQL,
}

ORDERED_QUERIES = {
    "borough_rollup",
    "card_tips_by_zone",
    "demand_by_hour",
    "demand_by_hour_from_silver",
    "gold_payment_analysis",
    "hour_demand_rank",
    "net_revenue_by_hour",
    "rejection_breakdown",
    "top_zones_by_revenue",
    "top_zones_by_volume",
    "weekday_weekend_demand",
}


@pytest.fixture(scope="module")
def answers(request, spark, any_data):
    """Map each selected query to a future of its columns and rows.

    Queries run concurrently because no single one saturates the cores.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, any_data)
        return result_df.columns, rows(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(answers, any_data, name):
    columns, actual = answers[name].result()
    expected = run_duckdb(any_data, STATEMENTS[name])
    assert columns == [column for column, *_ in expected.description]
    assert_same_rows(actual, expected.fetchall(), ordered=name in ORDERED_QUERIES)
