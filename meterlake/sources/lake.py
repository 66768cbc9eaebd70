"""Data lake tables, stored under one root directory and registered in one catalog database.

Tables are plain directories overwritten by Spark's built-in writer. Individual files swapped out
of a table are archived under ``retired``. Only one job may write to a table at a time.
"""

import json
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterlake.functions.literals import sql_name, sql_string_literal
from meterlake.session import SharedOverride, run_concurrently
from meterlake.sources.files import Location
from meterlake.sources.scratch import TempFolder, ScratchSpace, create_scratch_folder
from meterlake.sources.tables import Table

# Each entry is a full or partial partition spec; omitted partition columns match any value.
# None selects the whole table.
Partitions = Sequence[Mapping[str, object]] | None

# By default, Spark sorts a task's rows by partition before writing. Concurrent writers stream rows
# to one open file per partition, falling back to a sort only for rows after the 16th file opens.
# With planned writes disabled, Spark picks the strategy at a single point and preserves the order
# of already sorted rows.
_CONCURRENT_WRITERS_OVERRIDE = SharedOverride(
    {
        "spark.sql.optimizer.plannedWrite.enabled": "false",
        "spark.sql.maxConcurrentOutputFileWriters": "16",
    }
)


class RowCountError(RuntimeError):
    """Raised when the actual row count does not match the expected count."""


class Lake:
    """Reads, writes and registers the tables under ``root``, and persists job state."""

    def __init__(self, spark: SparkSession, root: str, database: str = "trip_lake"):
        self.spark = spark
        self.root = Location(spark, Location(spark, root).uri)
        self.database = database
        self._registered = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake with its own database. Both are removed at exit."""
        scratch_dir = create_scratch_folder(spark, "lake")
        ScratchSpace.of(spark).databases.append(scratch_dir.name)
        return cls(spark, scratch_dir.path, scratch_dir.name)

    def path(self, table: Table) -> str:
        return f"{self.root.path}/{table.folder}"

    def name(self, table: Table) -> str:
        """Return the table's database-qualified SQL identifier."""
        return f"{sql_name(self.database)}.{sql_name(table.name)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has data files or a pending rewrite that will restore them."""
        if self._pending_rewrite(table):
            return True
        return (self.root / table.folder).exists() and not self.files(table).isEmpty()

    def files(self, table: Table) -> DataFrame:
        """List each data file's ``path``, ``length`` and partition values without reading it."""
        partition_exprs = (
            f"CAST(regexp_extract(path, '.*/{key}=([^/]*)') AS {table.columns[key]}) AS {key}"
            for key in table.partition_by
        )
        listing = self.spark.read.load(self.path(table), "binaryFile")
        return listing.selectExpr("path", "length", *partition_exprs)

    def read(self, table: Table) -> DataFrame:
        """Read the table by path. No catalog entry is needed, so this works in any session."""
        return self._scan(table, self.path(table))

    def read_files(self, table: Table, paths: list[str]) -> DataFrame:
        """Read only the given data files from the table."""
        return self._scan(table, self.path(table), paths)

    def read_or_empty(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the table or the given partitions, returning an empty DataFrame if none exist.

        Only the requested partitions are listed.
        """
        input_dirs = self._folders(table, partitions)
        return (
            self._scan(table, self.path(table), input_dirs)
            if input_dirs
            else self._no_rows(table)
        )

    def read_for_update(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Complete any pending rewrite, then call ``read_or_empty``.

        Intended for the job that owns the table.
        """
        self.finish_rewrite(table)
        return self.read_or_empty(table, partitions)

    def register(self, table: Table, path: str | None = None) -> None:
        """Register an external table at ``path``, which defaults to the table's directory.

        Replaces any existing catalog entry with the same name without deleting its files.
        """
        name = self._vacate(table)
        options = ", ".join(
            f"{sql_string_literal(key)} {sql_string_literal(value)}"
            for key, value in table.options.items()
        )
        partition_cols = ", ".join(map(sql_name, table.partition_by))
        location = Location(self.spark, path).uri if path else self.path(table)
        self.spark.sql(
            f"CREATE TABLE {name} ({table.schema}) USING {table.format} OPTIONS ({options}) "
            f"{f'PARTITIONED BY ({partition_cols})' if partition_cols else ''} LOCATION {sql_string_literal(location)}"
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(name)
        self._registered.add(table.name)

    def register_view(self, table: Table, query: str) -> None:
        """Like ``register``, but create a view from a SQL query."""
        self.spark.sql(f"CREATE VIEW {self._vacate(table)} AS {query}")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table, including its data files, and read it back."""
        self._forget_rewrite(table)
        self._overwrite(table, df, None)
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Partitions = None
    ) -> DataFrame:
        """Overwrite the given partitions with ``df`` and read them back.

        All rows must belong to those partitions. Any that receives no rows is truncated. If no
        partitions are given, overwrites those present in ``df`` and returns the entire table.
        """
        self.finish_rewrite(table)
        self._overwrite(table, df, partitions or ())
        return self.read_or_empty(table, partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table. Not atomic: an interruption may leave a partial write."""
        self.finish_rewrite(table)
        if (self.root / f"{table.folder}/_temporary").exists():
            # A killed write left stale task output, which Hadoop would commit with this append.
            self.rewrite(table, self.read(table).union(table.project(df)))
        else:
            self._save(table, df, self.path(table), mode="append")
            self.register(table)

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions = None,
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Overwrite the table or the given partitions with data derived from the same table.

        The data is first staged and, if ``expected_rows`` is given, its row count is validated. An
        interruption during staging leaves the table unchanged. After a later interruption, or if
        the published and staged row counts differ, the next job to update the table completes the
        rewrite from the staged data. Returns the rewritten table or partitions, read from storage.
        """
        if self._pending_rewrite(table):
            raise RuntimeError(
                f"{table.name} is half rewritten; read it with read_for_update"
            )
        staging_dir = TempFolder(self.root / "staging", table.name)
        try:
            self._save(table, df, staging_dir.path)
            staged_count = self._scan(table, staging_dir.path).count()
            _require_row_count(
                table,
                staged_count,
                staged_count if expected_rows is None else expected_rows,
            )
        except Exception:
            staging_dir.discard()
            raise
        pending = {
            "copy": staging_dir.name,
            "partitions": partitions,
            "rows": staged_count,
        }
        self.write_note(f"{table.name}.rewrite", pending)
        self.finish_rewrite(table)
        staging_dir.discard()
        return self.read_or_empty(table, partitions)

    def swap_files(
        self,
        table: Table,
        old_paths: Sequence[str],
        new_dfs: Sequence[DataFrame],
        expected_rows: int,
    ) -> None:
        """Replace the given data files with new data, leaving all other files untouched.

        The DataFrames are staged concurrently and their total row count is validated. The old
        files are then moved to ``retired`` and the staged files into the table. Recovery from an
        interruption works as in ``rewrite``.
        """
        if self._pending_rewrite(table):
            raise RuntimeError(
                f"{table.name} is half rewritten; read it with read_for_update"
            )
        staging_dir = TempFolder(self.root / "staging", table.name)
        writes = [
            partial(self._save, table, df, f"{staging_dir.path}/{index}")
            for index, df in enumerate(new_dfs)
        ]
        partition_depth = len(table.partition_by)
        try:
            run_concurrently(self.spark, *writes)
            staged_df = self.spark.read.schema(table.schema).load(
                staging_dir.path,
                table.format,
                recursiveFileLookup=True,
                **table.options,
            )
            _require_row_count(table, staged_df.count(), expected_rows)
        except Exception:
            staging_dir.discard()
            raise

        def plan_move(target_root: str, path: str) -> tuple[str, str]:
            return path, "/".join(
                [target_root, *path.split("/")[-1 - partition_depth : -1]]
            )

        moves = [
            plan_move(f"{self.root.path}/retired/{staging_dir.name}", path)
            for path in old_paths
        ]
        moves += [
            plan_move(self.path(table), path)
            for path in staging_dir.glob("*/" * partition_depth + "*/part-*")
        ]
        self.write_note(f"{table.name}.rewrite", {"moves": moves})
        self.finish_rewrite(table)
        staging_dir.discard()

    def finish_rewrite(self, table: Table) -> None:
        """Complete an in-progress or interrupted rewrite or file swap."""
        pending = self._pending_rewrite(table)
        if "moves" in pending:
            self._move_files(table, pending["moves"])
        elif pending:
            staged_df = self._scan(table, f"{self.root.path}/staging/{pending['copy']}")
            self._overwrite(table, staged_df, pending["partitions"])
            published_df = self.read_or_empty(table, pending["partitions"])
            _require_row_count(table, published_df.count(), pending["rows"])
        self._forget_rewrite(table)

    def read_note(self, name: str) -> dict:
        """Return a job's last saved state, or an empty dict if the file is missing or truncated."""
        state_file = self.root / f"notes/{name}.json"
        try:
            return json.loads(state_file.read_text()) if state_file.exists() else {}
        except json.JSONDecodeError:
            return {}

    def write_note(self, name: str, state: Mapping) -> None:
        (self.root / f"notes/{name}.json").write_text(json.dumps(state, default=str))

    def _vacate(self, table: Table) -> str:
        """Drop any external table or view with this table's name, and return the qualified name."""
        name = self.name(table)
        catalog = self.spark.catalog
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(self.database)} "
            f"LOCATION {sql_string_literal(f'{self.root.path}/warehouse')}"
        )
        if catalog.tableExists(name):
            object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
                catalog.getTable(name).tableType
            )
            if not object_type:
                raise ValueError(
                    f"{name} is not an external table; replacing it would lose data"
                )
            self.spark.sql(f"DROP {object_type} {name}")
        return name

    def _move_files(self, table: Table, moves: Sequence[Sequence[str]]) -> None:
        """Move each file to its target directory, skipping files moved by a previous attempt."""
        for source_path, target_dir in moves:
            if (file := Location(self.spark, source_path)).exists():
                file.move_into(Location(self.spark, target_dir))
        self.register(table)

    def _pending_rewrite(self, table: Table) -> dict:
        return self.read_note(f"{table.name}.rewrite")

    def _forget_rewrite(self, table: Table) -> None:
        if self._pending_rewrite(table):
            self.write_note(f"{table.name}.rewrite", {})

    def _overwrite(self, table: Table, df: DataFrame, partitions: Partitions) -> None:
        # Dynamic overwrite skips partitions that receive no rows. Marker files that remain after
        # the write identify those partitions so they can be truncated.
        markers = {
            partition_dir: Location(self.spark, f"{partition_dir}/_outdated")
            for partition_dir in self._folders(table, partitions or ())
        }
        for marker in markers.values():
            marker.write_text("")
        overwrite_mode = "static" if partitions is None else "dynamic"
        self._save(
            table,
            df,
            self.path(table),
            mode="overwrite",
            partitionOverwriteMode=overwrite_mode,
        )
        for partition_dir, marker in markers.items():
            if marker.exists():
                empty_df = self._no_rows(table).drop(*table.partition_by)
                empty_df.write.save(
                    partition_dir, table.format, "overwrite", **table.options
                )
        if partitions and table.name in self._registered:
            self._register_partitions(table, partitions)
        else:
            self.register(table)

    def _register_partitions(self, table: Table, partitions: Partitions) -> None:
        """Add only the given partitions to the catalog, so the cost is independent of table size."""
        clauses = []
        for partition_dir in self._folders(table, partitions):
            key_values = (
                segment.split("=")
                for segment in partition_dir.split("/")[-len(table.partition_by) :]
            )
            partition_spec = ", ".join(
                f"{key} = {sql_string_literal(value)}" for key, value in key_values
            )
            clauses.append(f"PARTITION ({partition_spec})")
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        self.spark.catalog.refreshTable(self.name(table))

    def _folders(self, table: Table, partitions: Partitions) -> list[str]:
        if partitions is None:
            return self.root.glob(table.folder)
        patterns = (
            "/".join(f"{key}={partition.get(key, '*')}" for key in table.partition_by)
            for partition in partitions
        )
        return [
            path
            for pattern in patterns
            for path in self.root.glob(f"{table.folder}/{pattern}")
        ]

    def _scan(
        self, table: Table, base_path: str, paths: list[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.format(table.format).schema(table.schema)
        df = reader.options(**table.options, basePath=base_path).load(
            paths or base_path
        )
        return df.selectExpr(*map(sql_name, table.columns))

    def _no_rows(self, table: Table) -> DataFrame:
        return self.spark.createDataFrame([], table.schema).limit(0)

    def _save(self, table: Table, df: DataFrame, path: str, **options: str) -> None:
        # Use the DataFrame's session, since streaming micro-batches run in a separate one.
        spark = df.sparkSession
        with (
            _CONCURRENT_WRITERS_OVERRIDE.applied(spark)
            if table.partition_by
            else nullcontext()
        ):
            self._writer(table, df).save(path, **options)

    @staticmethod
    def _writer(table: Table, df: DataFrame) -> DataFrameWriter:
        options = {
            key: value for key, value in table.options.items() if key != "nullValue"
        }
        writer = table.project(df).write.format(table.format).options(**options)
        return writer.partitionBy(*table.partition_by) if table.partition_by else writer


def _require_row_count(table: Table, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountError(f"{table.name}: rewrote {actual} of {expected} rows")
