"""Test helpers for row comparison, DuckDB queries, Spark task metrics and fault injection."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd

from meterlake.queries.shared_sql import TRIPS_CTE
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import create_scratch_folder
from tests.datasets import COLUMNS


def rows(df) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def comparable(row: tuple) -> tuple:
    """Return a sortable, hashable key for a row that may contain nulls or NaN."""
    return tuple((0, 0) if v is None else (1, 0) if v != v else (2, v) for v in row)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two DataFrames or lists of tuples match within floating-point tolerance.

    Rows are compared as multisets unless ``ordered`` is true.
    """
    sides = (actual, expected)
    actual, expected = (
        side if isinstance(side, list) else rows(side) for side in sides
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=comparable)
        expected = sorted(expected, key=comparable)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_duckdb(data_dir: str, sql: str):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and return the cursor."""
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def reference_valid_trips(data_dir: str) -> pd.DataFrame:
    """Load valid January trips from ``data_dir`` with DuckDB, for brute-force checks."""
    cursor = run_duckdb(
        data_dir,
        f"""WITH {TRIPS_CTE}
        SELECT origin, destination, pickup, dropoff, pickup_date, pickup_hour, pickup_dow, duration,
            exact_duration, trip_distance, payment_type, fare_amount, total_amount,
            tip::DOUBLE AS tip
        FROM valid""",
    )
    return pd.DataFrame(
        cursor.fetchall(), columns=[name for name, *_ in cursor.description]
    )


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(lake: Lake, table) -> set[Path]:
    return set(local_path(lake.path(table)).rglob("part-*"))


@contextmanager
def measured(spark):
    """Yield a counter that is populated with Spark task metrics when the block exits.

    ``read``, ``shuffled`` and ``trips_read`` are total record counts. ``task_rows`` and
    ``task_memory`` are the maximum records read and peak memory in bytes of any single task.
    """
    spark_context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_dir = local_path(create_scratch_folder(spark, "events").uri)
    log_dir.mkdir(parents=True)
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    trip_accumulator_ids = set()
    for event in map(json.loads, (log_dir / "log").read_bytes().splitlines()):
        if plan := event.get("sparkPlanInfo"):
            trip_accumulator_ids.update(_trip_scan_row_metrics(plan))
        if task_metrics := event.get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            records_read = task_metrics["Input Metrics"]["Records Read"]
            records_read += task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics["task_rows"] = max(metrics["task_rows"], records_read)
            metrics["task_memory"] = max(
                metrics["task_memory"], task_metrics["Peak Execution Memory"]
            )
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in trip_accumulator_ids:
                    metrics["trips_read"] += int(accumulator["Update"])


def _trip_scan_row_metrics(node: dict):
    """Yield row-count accumulator IDs for a plan's trip scans, excluding footer-only counts."""
    metadata = node["metadata"]
    if (
        "bronze_trips" in metadata.get("Location", "")
        and metadata["ReadSchema"] != "struct<>"
    ):
        yield from (
            m["accumulatorId"] for m in node["metrics"] if "output rows" in m["name"]
        )
    for child in node["children"]:
        yield from _trip_scan_row_metrics(child)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


class FailingWriteLake(Lake):
    """Lake that simulates a crash by raising ``Stopped`` after a partial write to a table."""

    def __init__(self, lake: Lake, table, after_writes: int = 0):
        super().__init__(lake.spark, lake.root.path, lake.database)
        self.table = table
        self.writes_left = after_writes

    def _move_files(self, table, moves):
        if table == self.table and not self.writes_left:
            super()._move_files(table, moves[:1])
            raise Stopped
        super()._move_files(table, moves)

    def _overwrite(self, table, df, partitions):
        if table == self.table:
            self.writes_left -= 1
            if self.writes_left < 0:
                super()._overwrite(table, df.limit(1), partitions)
                raise Stopped
        super()._overwrite(table, df, partitions)
