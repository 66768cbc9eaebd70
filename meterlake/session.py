"""Spark session creation, temporary config overrides and concurrent actions."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock, RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS_LOCK = RLock()

# A trip record is about 14 times larger in a task's hash table than in Parquet.
_SMALL_SPLIT_BYTES = 16 * 2**20


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving resource and catalog settings to ``spark-submit``.

    The library also works with any other session, regardless of its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("meterlake").config(
        map={
            "spark.ui.enabled": "false",
            # Recording a Python call site costs milliseconds for every column expression.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Returns the results in input order. An exception is raised only after all actions finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Only one thread can enter the context at a time."""
    with _SETTINGS_LOCK, _apply_settings(spark, settings):
        yield


class SharedOverride:
    """A reference-counted version of ``overridden`` for concurrent use.

    The original session settings are restored when the last active context exits.
    """

    def __init__(self, settings: Mapping[str, str]):
        self.settings = settings
        self._lock = Lock()
        self._blocks = Counter()
        self._restores = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._blocks[spark]:
                self._restores[spark] = _apply_settings(spark, self.settings)
            self._blocks[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks[spark] -= 1
                if not self._blocks[spark]:
                    del self._blocks[spark]
                    self._restores.pop(spark).close()


def _apply_settings(spark: SparkSession, settings: Mapping[str, str]) -> ExitStack:
    """Apply settings in order and return an ExitStack that reverts them in reverse order."""
    with ExitStack() as stack:
        for key, value in settings.items():
            previous = spark.conf.get(key, None)
            if previous is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous)
            spark.conf.set(key, value)
        return stack.pop_all()


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit task size for a high-cardinality aggregation over ``rows``.

    When nearly every grouping key is unique, each task holds its entire input in memory. Files are
    therefore read in small splits (never less than a row group) and shuffled to at least as many
    partitions as there are splits, so larger inputs increase task count rather than task size.
    """
    spark = rows.sparkSession
    split_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with overridden(
        spark,
        {
            split_key: str(
                min(parse_bytes(spark.conf.get(split_key)), _SMALL_SPLIT_BYTES)
            )
        },
    ):
        # A DataFrame reuses the splits from its first plan, so create a new one to force replanning.
        num_splits = rows.select("*").rdd.getNumPartitions()
        with overridden(
            spark,
            {partitions_key: str(max(int(spark.conf.get(partitions_key)), num_splits))},
        ):
            yield
