"""Streaming source for trip files and helpers for running streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.functions.literals import sql_schema
from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources.files import Location
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import create_scratch_folder
from meterlake.sources.trips import conform_trips

_FILES_PER_REPLAYED_BATCH = 4
_MAX_ROWS_PER_REPLAYED_FILE = 5_000_000


def read_trip_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str = sql_schema(TRIP_COLUMNS),
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet trip files from a directory and conform them to the current schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_trips(reader.parquet(input_dir))


def start_job(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    lake: Lake,
    name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its ID.

    ``every`` is a trigger interval such as '15 minutes'. If None, the job processes the available
    files and stops. Checkpoints are stored in the lake under ``name``. On restart, the last batch
    may be retried with the same ID and rows, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{lake.root.path}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def replay(
    trips: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay trips through a streaming job in about ``num_batches`` batches and await completion.

    The last batch of files is added only after the job has stopped. The job then restarts from its
    checkpoint to process them, simulating a scheduled run.
    """
    spark = trips.sparkSession
    scratch_dir = create_scratch_folder(spark, "feed")
    staging_dir = scratch_dir / "outbox"
    input_dir = scratch_dir / "inbox"
    rows_per_file = math.ceil(trips.count() / (num_batches * _FILES_PER_REPLAYED_BATCH))
    try:
        trips.write.option(
            "maxRecordsPerFile", min(rows_per_file, _MAX_ROWS_PER_REPLAYED_FILE)
        ).parquet(staging_dir.path)
        files = staging_dir.glob("*.parquet")
        files_per_batch = math.ceil(len(files) / num_batches)
        last_batch_start = (len(files) - 1) // files_per_batch * files_per_batch
        for new_files in filter(
            None, (files[:last_batch_start], files[last_batch_start:])
        ):
            for path in new_files:
                Location(spark, path).move_into(input_dir)
            start_query(
                read_trip_stream(spark, input_dir.path, trips.schema, files_per_batch)
            ).awaitTermination()
    finally:
        scratch_dir.discard()
