"""Build and maintain a lake of taxi trips, or run a ready-made query over a data folder."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from inspect import signature
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.literals import sql_schema
from meterlake.functions.wallclock import Month
from meterlake.operators.rules import DEFAULT_MONTH, Rule, TripRules
from meterlake.plans import (
    backfill,
    compaction,
    delivery_load,
    exports,
    late_merge,
    refresh,
    replay,
    reports,
    zone_merge,
)
from meterlake.queries.catalog import QUERIES
from meterlake.schemas import TRIP_COLUMNS
from meterlake.session import get_session
from meterlake.sources.csv_files import scan_lookup
from meterlake.sources.lake import Lake
from meterlake.sources.tables import SILVER
from meterlake.sources.trips import union_layouts, scan_trips, with_file_month
from meterlake.streaming import dedup, demand, routing
from meterlake.streaming.feed import read_trip_stream

Arguments = argparse.Namespace

_PATHS = {
    "trips": "Parquet trips, as a file or a folder",
    "zones": "the zone CSV",
    "log": "the Parquet landing log of uploads",
    "revisions": "Parquet zone revisions",
    "to": "the folder to write to",
    "inbox": "the folder in which Parquet trip files appear",
    "data": "a data folder with one <table>.parquet per source table",
}
_COMPACTABLE = {table.name: table for table in (SILVER, backfill.SILVER_HISTORY)}


class _StreamingJob(NamedTuple):
    start: Callable
    summary: str
    paths: tuple[str, ...] = ()
    reads_uploads: bool = False


_STREAMING_JOBS = {
    "validate": _StreamingJob(
        routing.start_validation, "Split trips into Silver and Rejected."
    ),
    "hourly": _StreamingJob(demand.start_hourly_demand, "Keep hourly Gold current."),
    "leaderboard": _StreamingJob(
        demand.start_zone_leaderboard,
        "Keep each day's 15 highest-earning zones.",
        ("zones",),
    ),
    "sliding": _StreamingJob(
        demand.start_sliding_demand, "Keep each zone's demand of the past hour."
    ),
    "spells": _StreamingJob(
        demand.start_busy_spells, "Keep each zone's unbroken spells of demand."
    ),
    "dedup": _StreamingJob(
        dedup.start_deduplication,
        "Store one copy of each uploaded trip.",
        reads_uploads=True,
    ),
    "lateness": _StreamingJob(
        routing.start_lateness_routing,
        "Set late uploads aside.",
        ("log",),
        reads_uploads=True,
    ),
}


def _lake(spark: SparkSession, given: Arguments) -> Lake:
    return Lake(spark, given.lake, given.database)


def _build_rules(given: Arguments) -> TripRules:
    return TripRules(
        given.month, extra=tuple(Rule.requiring(*rule) for rule in given.require)
    )


def _refresh(spark: SparkSession, given: Arguments) -> DataFrame:
    """Rebuild Silver, Rejected and Gold from one month's files, or finish a stopped rebuild."""
    lake = _lake(spark, given)
    refresh.full_refresh(lake, given.trips, given.zones, _build_rules(given))
    return refresh.lake_status(lake).join(refresh.table_sizes(lake), "table_name")


def _export(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write the five reports from Gold as CSV."""
    return exports.export_reports(_lake(spark, given), given.to)


def _report(spark: SparkSession, given: Arguments) -> DataFrame | None:
    """Answer a question from the stored tables, without going back to the raw trips."""
    result_df = reports.report(_lake(spark, given), given.name)
    return result_df.write.parquet(given.to) if given.to else result_df


def _backfill(spark: SparkSession, given: Arguments) -> DataFrame:
    """Load monthly files, of any layout, into the history tables."""
    lake = _lake(spark, given)
    files = [(Month.parse(month), path) for month, path in given.file]
    trips_df = union_layouts(
        *(with_file_month(scan_trips(spark, path), month) for month, path in files)
    )
    reload_months = [month for month, _ in files] if given.reload else None
    backfill.backfill(lake, trips_df, reload_months, _build_rules(given))
    return backfill.backfill_status(lake).orderBy("file_month")


def _load_deliveries(spark: SparkSession, given: Arguments) -> DataFrame:
    """Load newly landed uploads; a resent file replaces its earlier version."""
    lake = _lake(spark, given)
    log_df = spark.read.parquet(given.log)
    trips_df = scan_trips(spark, given.trips)
    delivery_load.load_deliveries(lake, log_df, trips_df, _build_rules(given))
    return delivery_load.delivery_status(lake)


def _merge_late(spark: SparkSession, given: Arguments) -> DataFrame:
    """Merge late uploads into an hourly table that starts from the lake's Silver."""
    lake = _lake(spark, given)
    if given.afresh or not lake.exists(late_merge.MERGED_HOURLY):
        late_merge.initialize_hourly_table(lake, lake.read(SILVER))
    log_df = spark.read.parquet(given.log)
    trips_df = scan_trips(spark, given.trips)
    return late_merge.merge_late_trips(lake, log_df, trips_df, _build_rules(given))


def _merge_zones(spark: SparkSession, given: Arguments) -> DataFrame:
    """Apply revisions to a stored zone dimension that starts from the zone CSV."""
    lake = _lake(spark, given)
    if given.afresh or not lake.exists(zone_merge.LATEST_ZONE_VERSIONS):
        zone_merge.initialize_zone_table(lake, scan_lookup(spark, given.zones))
    return zone_merge.merge_zone_revisions(lake, spark.read.parquet(given.revisions))


def _replay(spark: SparkSession, given: Arguments) -> DataFrame:
    """Move the trips that lack only a passenger count from Rejected to Silver, and redo Gold."""
    lake = _lake(spark, given)
    original_rules = _build_rules(given)
    relaxed_rules = replace(original_rules, allow_missing_passengers=True)
    replay.replay_rejected(
        lake, scan_trips(spark, given.trips), relaxed_rules, original_rules
    )
    silver_df = lake.read(SILVER)
    refresh.store(
        lake, refresh.build_gold_outputs(silver_df, scan_lookup(spark, given.zones))
    )
    return replay.recovered_demand(silver_df, original_rules).orderBy("pickup_hour")


def _compact(spark: SparkSession, given: Arguments) -> DataFrame:
    """Merge a Silver table's small files."""
    return compaction.compact(_lake(spark, given), _COMPACTABLE[given.table])


def _stream(spark: SparkSession, given: Arguments) -> None:
    job = _STREAMING_JOBS[given.job]
    columns = (
        {"delivery_id": "bigint", **TRIP_COLUMNS} if job.reads_uploads else TRIP_COLUMNS
    )
    job_kwargs = {} if job.reads_uploads else {"rules": _build_rules(given)}
    if "zones" in job.paths:
        job_kwargs["lookup"] = scan_lookup(spark, given.zones)
    if "log" in job.paths:
        job_kwargs["read_log"] = partial(spark.read.parquet, given.log)
    trips_df = read_trip_stream(spark, given.inbox, sql_schema(columns))
    job.start(
        trips_df, _lake(spark, given), every=given.every, **job_kwargs
    ).awaitTermination()


def _query(spark: SparkSession, given: Arguments) -> DataFrame | None:
    query_kwargs = {"month": given.month} if "month" in given else {}
    result_df = QUERIES[given.name](spark, given.data, **query_kwargs)
    return result_df.write.parquet(given.to) if given.to else result_df


def _add_command(
    subparsers,
    name: str,
    handler: Callable,
    *path_options: str,
    summary: str = "",
    lake: bool = True,
) -> argparse.ArgumentParser:
    """Register a subcommand with its required path options and, by default, the lake options."""
    summary = summary or handler.__doc__
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(run=handler)
    for option in path_options:
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=_PATHS[option]
        )
    if lake:
        parser.add_argument(
            "--lake", required=True, metavar="PATH", help="the lake's root folder"
        )
        parser.add_argument(
            "--database", default="trip_lake", help="where to register its tables"
        )
    return parser


def _add_month_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--month", type=Month.parse, default=DEFAULT_MONTH, metavar="YYYY-MM"
    )


def _add_rule_arguments(
    parser: argparse.ArgumentParser, one_month: bool = True
) -> None:
    if one_month:
        _add_month_argument(parser)
    else:
        parser.set_defaults(month=None)
    parser.add_argument(
        "--require",
        nargs=2,
        action="append",
        default=[],
        metavar=("REASON", "CONDITION"),
        help="also reject, under that reason, trips that don't meet a SQL condition",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_rule_arguments(_add_command(subparsers, "refresh", _refresh, "trips", "zones"))
    _add_command(subparsers, "export", _export, "to")
    _add_rule_arguments(_add_command(subparsers, "replay", _replay, "trips", "zones"))
    _add_rule_arguments(
        _add_command(subparsers, "load-deliveries", _load_deliveries, "log", "trips"),
        one_month=False,
    )

    subparser = _add_command(subparsers, "report", _report)
    subparser.add_argument("name", choices=reports.REPORTS)
    subparser.add_argument(
        "--to", metavar="PATH", help="a new folder for the result as Parquet"
    )

    subparser = _add_command(subparsers, "merge-late", _merge_late, "log", "trips")
    subparser.add_argument(
        "--afresh", action="store_true", help="start over, as after a refresh"
    )
    _add_rule_arguments(subparser)

    subparser = _add_command(
        subparsers, "merge-zones", _merge_zones, "zones", "revisions"
    )
    subparser.add_argument(
        "--afresh", action="store_true", help="start over from the zone CSV"
    )

    subparser = _add_command(subparsers, "backfill", _backfill)
    subparser.add_argument(
        "--file", nargs=2, action="append", required=True, metavar=("YYYY-MM", "PATH")
    )
    subparser.add_argument(
        "--reload", action="store_true", help="also redo finished months"
    )
    _add_rule_arguments(subparser, one_month=False)

    subparser = _add_command(subparsers, "compact", _compact)
    subparser.add_argument("--table", choices=_COMPACTABLE, default=SILVER.name)

    subparser = subparsers.add_parser(
        "stream", help="Keep a table current while trip files arrive."
    )
    job_subparsers = subparser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _STREAMING_JOBS.items():
        job_parser = _add_command(
            job_subparsers, name, _stream, "inbox", *job.paths, summary=job.summary
        )
        job_parser.add_argument(
            "--every", help="such as '15 minutes'; by default, catch up and end"
        )
        if not job.reads_uploads:
            _add_rule_arguments(job_parser)

    subparser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_subparsers = subparser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in QUERIES.items():
        query_parser = _add_command(
            query_subparsers, name, _query, "data", summary=query.__doc__, lake=False
        )
        query_parser.add_argument(
            "--to", metavar="PATH", help="a new folder for the result as Parquet"
        )
        if "month" in signature(query).parameters:
            _add_month_argument(query_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result_df = args.run(get_session(), args)
    if result_df is not None:
        result_df.show(50, truncate=40)
