"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can reach that folder, so what is stored there outlives the loss of any of them.
Each application works in a new folder below it, which is removed when the program ends.
"""

import atexit
import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import RLock

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.literals import sql_name
from meterlake.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCK = RLock()
_SCRATCH_SPACES: dict[str, "ScratchSpace"] = {}


class TempFolder(Location):
    """A randomly named temporary directory. This is the only kind of path the library can delete."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}_{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to this directory as Parquet and read it back."""
        rows.write.parquet(self.path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        self._system.delete(self._path, True)


class ScratchSpace:
    """Manages the scratch directories and databases of one Spark application."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = TempFolder(Location(spark, _get_scratch_root(spark)), "meterlake")
        self.databases: list[str] = []
        self.package_shipped = False

    @classmethod
    def of(cls, spark: SparkSession) -> "ScratchSpace":
        """Get or create the application's scratch space, which is cleaned up at exit."""
        app_id = spark.sparkContext.applicationId
        with _LOCK:
            if app_id not in _SCRATCH_SPACES:
                _SCRATCH_SPACES[app_id] = cls(spark)
                atexit.register(_SCRATCH_SPACES[app_id]._clear_at_exit)
            return _SCRATCH_SPACES[app_id]

    def clear(self) -> None:
        """Delete all scratch data. Call only once the library and its results are no longer needed.

        Dropping databases requires an active session, so call this before ``spark.stop()``.
        """
        try:
            while self.databases and self.spark.sparkContext._jsc is not None:
                self.spark.sql(
                    f"DROP DATABASE IF EXISTS {sql_name(self.databases.pop())} CASCADE"
                )
        finally:
            self.root.discard()

    def _clear_at_exit(self) -> None:
        with suppress(
            Py4JError, ConnectionError
        ):  # The JVM may have already shut down.
            self.clear()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return (checkpoint_dir or tempfile.gettempdir()).rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """Return a new temporary directory in the application's scratch space."""
    return TempFolder(ScratchSpace.of(spark).root, label)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so they can import it without installing it."""
    scratch_space = ScratchSpace.of(spark)
    with _LOCK:
        if scratch_space.package_shipped:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        if (
            package_dir.is_dir()
        ):  # Otherwise it was submitted as an archive, which Spark distributes.
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            target = scratch_space.root / f"{scratch_space.root.name}.zip"
            target.write_bytes(buffer.getvalue())
            spark.sparkContext.addPyFile(target.uri)
        scratch_space.package_shipped = True


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame in scratch storage so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics. Joins then broadcast
    the result if it is within ``spark.sql.autoBroadcastJoinThreshold``, and shuffle it otherwise.
    """
    return create_scratch_folder(rows.sparkSession, label).store(rows)


@contextmanager
def temporary(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the context exits."""
    scratch_dir = create_scratch_folder(rows.sparkSession, label)
    try:
        yield scratch_dir.store(rows)
    finally:
        scratch_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
