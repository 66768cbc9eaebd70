"""Group the Parquet files under a path by schema, using only footer metadata."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.sources.files import Location


class Layout(NamedTuple):
    """A group of files with compatible schemas and the DataFrame that reads them."""

    paths: list[str]
    rows: DataFrame


def parquet_layouts(spark: SparkSession, path: str) -> list[Layout]:
    """Group the files under a path so that no group has conflicting column types.

    By default, Spark infers the schema from one file and drops columns found only in other files.
    Footers are read on the executors, and only once unless there is a type conflict.
    """
    if schema := _try_merge_schemas(spark, [path]):
        return [Layout([path], spark.read.schema(schema).parquet(path))]
    input_files = sorted(spark.read.parquet(path).inputFiles())
    escaped_paths = [
        re.sub(r"[][{}*?,\\]", r"\\\g<0>", unquote(file)) for file in input_files
    ]
    paths_by_schema: dict[StructType, list[str]] = {}
    for schema, group_paths in _split_into_mergeable_groups(spark, escaped_paths):
        paths_by_schema.setdefault(schema, []).extend(group_paths)
    options = {"basePath": path} if Location(spark, path).exists() else {}
    return [
        Layout(
            group_paths,
            spark.read.schema(schema).options(**options).parquet(*group_paths),
        )
        for schema, group_paths in paths_by_schema.items()
    ]


def _split_into_mergeable_groups(
    spark: SparkSession, files: list[str]
) -> Iterator[tuple[StructType, list]]:
    """Recursively bisect the file list until the schemas in each group can be merged.

    File names sort chronologically, so only a few splits are needed.
    """
    for half in (files[: len(files) // 2], files[len(files) // 2 :]):
        if schema := _try_merge_schemas(spark, half):
            yield schema, half
        else:
            yield from _split_into_mergeable_groups(spark, half)


def _try_merge_schemas(spark: SparkSession, paths: list[str]) -> StructType | None:
    try:
        return spark.read.parquet(*paths, mergeSchema=True).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None
