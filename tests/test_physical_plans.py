"""Tests for the physical plan properties and execution metrics that drive report cost at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake.operators.numbering import number_duplicates
from meterlake.operators.split import rejected_trips
from meterlake.queries import (
    demand,
    dispatch,
    inputs,
    quality,
    revenue,
    summaries,
    upkeep,
)
from meterlake.queries.catalog import QUERIES
from meterlake.schemas import CHARGE_COLUMNS
from meterlake.session import overridden
from meterlake.sources.dataset import read_trips
from meterlake.sources.tables import SILVER
from tests.datasets import frame, make_trip
from tests.support import assert_same_rows, measured, rows

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in {module.__name__ for module in (demand, dispatch, quality, revenue)}
]


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan without truncation."""
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with overridden(df.sparkSession, no_truncation_conf):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def find_trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "bronze_trips" in line
    ]


# These queries compute a small intermediate result, then rescan the trips to avoid shuffling them.
# column_profile reads each column once, but scans integer and floating-point columns separately.
TWO_PASS_QUERIES = (
    "fare_outliers",
    "fare_reversal_matching",
    "net_revenue_by_hour",
    "column_profile",
)


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_redundant_scans_python_udfs_and_cross_joins(
    spark, small_data, name
):
    with measured(spark) as metrics:
        plan = get_executed_plan(QUERIES[name](spark, small_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    trip_count = pq.read_metadata(f"{small_data}/bronze_trips.parquet").num_rows
    assert 0 < metrics["trips_read"] <= trip_count * (1 + (name in TWO_PASS_QUERIES))


@pytest.mark.parametrize(
    "query, most",
    [
        (summaries.stratified_trip_sample, 0.15),
        (quality.fare_reversal_matching, 0.05),
        (quality.net_revenue_by_hour, 0.95),
    ],
)
def test_sampling_and_matching_shuffle_bounded_fraction_of_trips(
    spark, medium_data, query, most
):
    with measured(spark) as metrics:
        rows(query(spark, medium_data))
    assert 0 < metrics["shuffled"] < most * read_trips(spark, medium_data).count()


DISTINCT_TRIPS, COPIES = 600_000, 100_000


@pytest.fixture(scope="module")
def bulky_data(spark, tmp_path_factory):
    """Write about 45 MB of synthetic valid trips with random charges and many duplicates of one trip."""
    data_dir = tmp_path_factory.mktemp("bulky")
    charge_exprs = {
        name: F.expr(f"IF(id % 7 = 0, 1, 1 + rand({seed}))")
        for seed, name in enumerate(CHARGE_COLUMNS)
    }
    ids_df = spark.range(DISTINCT_TRIPS + COPIES, numPartitions=1)
    trips_df = (
        ids_df.crossJoin(F.broadcast(frame(spark, [make_trip()])))
        .withColumns(charge_exprs)
        .drop("id")
    )
    trips_df.write.option("parquet.block.size", 2**21).parquet(
        f"{data_dir}/bronze_trips.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, repeats",
    [
        (quality.duplicate_trips_audit, ("copies - 1", "overstated_revenue")),
        (quality.net_revenue_by_hour, ("repeated_trips", "repeated_revenue")),
    ],
)
def test_duplicate_detection_limits_task_size_regardless_of_session_conf(
    spark, bulky_data, query, repeats
):
    single_task_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, single_task_conf), measured(spark) as metrics:
        actual = rows(query(spark, bulky_data).selectExpr(*repeats))
        assert {
            key: spark.conf.get(key) for key in single_task_conf
        } == single_task_conf
    assert actual == [(COPIES - 1, (COPIES - 1) * 13.5)]
    assert 0 < metrics["task_rows"] < (DISTINCT_TRIPS + COPIES) / 2
    assert metrics["shuffled"] < DISTINCT_TRIPS + 100


def test_validation_predicates_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_data
):
    [scan] = find_trip_scans(
        get_executed_plan(demand.demand_by_hour(spark, small_data))
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)", scan
    ).groups()
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01" in pushed_filters
    assert "GreaterThan(fare_amount,0.0)" in pushed_filters
    assert "LessThanOrEqual(pulocationid,263)" in pushed_filters
    assert read_schema.count(":") == 8


def test_splitting_valid_and_rejected_trips_does_not_shuffle(spark, small_data):
    for df in (
        inputs.load_silver(spark, small_data),
        rejected_trips(read_trips(spark, small_data)),
    ):
        assert "Exchange" not in get_executed_plan(df)


def test_number_duplicates_scans_trips_once(spark, small_data):
    trips_df = inputs.load_silver(spark, small_data).select(
        "pulocationid", "fare_amount", "pickup_date"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                find_trip_scans(
                    get_executed_plan(
                        number_duplicates(trips_df.toDF(*trips_df.columns))
                    )
                )
            )
            == 1
        )


def test_silver_month_filter_uses_partition_pruning(spark, lake, small_data):
    stored_df = lake.replace(SILVER, inputs.load_silver(spark, small_data))
    plan = get_executed_plan(stored_df.where("pickup_month = 2"))
    assert re.search(r"PartitionFilters: \[[^]]*pickup_month", plan)


def test_mixed_layout_ingest_does_not_sort_or_shuffle(spark, small_data):
    with measured(spark) as metrics:
        stored_df = upkeep.mixed_layout_ingest(spark, small_data)
    assert metrics["read"] == stored_df.count() > 0
    assert metrics["task_memory"] == metrics["shuffled"] == 0


def test_trips_are_aggregated_before_zone_names_are_joined(spark, small_data):
    plan = get_executed_plan(inputs.load_zone_gold(spark, small_data))
    assert plan.index("Join") < plan.index("HashAggregate")


def test_broadcast_join_falls_back_to_shuffle_above_size_threshold(spark, small_data):
    broadcast_join_df = quality.fare_outliers(spark, small_data)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(broadcast_join_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        shuffle_join_df = quality.fare_outliers(spark, small_data)
        assert "Broadcast" not in get_executed_plan(shuffle_join_df)
        assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_results_are_independent_of_session_conf_and_file_splits(spark, awkward_data):
    expected = sorted(rows(inputs.load_hourly_gold(spark, awkward_data)))
    session_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "10000",
    }
    with overridden(spark, session_conf):
        assert sorted(rows(inputs.load_hourly_gold(spark, awkward_data))) == expected
