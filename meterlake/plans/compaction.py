"""Compact the small files that frequent loads create in a partitioned table."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.lake import Lake
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import SILVER, Table

TARGET_FILE_BYTES = 128 * 2**20
_MAX_CONCURRENT_GROUPS = 16


def compact(
    lake: Lake, table: Table = SILVER, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition's files under half of ``target_bytes``, without reading the others.

    Returns the ``files_before`` and ``files_after`` counts for every partition.
    """
    lake.finish_rewrite(table)
    partition_cols = list(table.partition_by)
    files = materialize(lake.files(table), "files")
    merge_small_files(lake, table, files, partition_cols, target_bytes)
    counts_before = files.groupBy(partition_cols).agg(
        F.count("*").alias("files_before")
    )
    counts_after = (
        lake.files(table).groupBy(partition_cols).agg(F.count("*").alias("files_after"))
    )
    return counts_before.join(counts_after, partition_cols)


def merge_small_files(
    lake: Lake,
    table: Table,
    files: DataFrame,
    group_cols: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge the small files in ``files``, a subset of ``lake.files``, grouped by ``group_cols``.

    Groups are merged concurrently and without a shuffle. The merged rows are transformed by
    ``arrange`` and written once, and the row count is validated before the old files are replaced.
    """
    groups = (
        files.filter(F.col("length") < target_bytes / 2)
        .groupBy(*group_cols)
        .agg(F.collect_list("path").alias("paths"), F.sum("length").alias("bytes"))
        .filter("size(paths) > 1")
        .collect()
    )
    for start in range(0, len(groups), _MAX_CONCURRENT_GROUPS):
        old_paths, merged_dfs = [], []
        for group in groups[start : start + _MAX_CONCURRENT_GROUPS]:
            num_files = min(math.ceil(group.bytes / target_bytes), len(group.paths) - 1)
            merged_dfs.append(
                arrange(lake.read_files(table, group.paths).coalesce(num_files))
            )
            old_paths += group.paths
        lake.swap_files(
            table,
            old_paths,
            merged_dfs,
            expected_rows=lake.read_files(table, old_paths).count(),
        )
