"""Tests for table writes, catalog registration, rewrites and scratch storage."""

from threading import Event
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from meterlake.session import SharedOverride, overridden, run_concurrently
from meterlake.sources.lake import Lake, RowCountError
from meterlake.sources.scratch import ScratchSpace, materialize, create_scratch_folder
from meterlake.sources.tables import Table
from tests.support import (
    Stopped,
    FailingWriteLake,
    assert_same_rows,
    list_data_files,
    local_path,
    rows,
)

UNPARTITIONED_TABLE = Table("flat", "flat", {"part": "bigint", "value": "bigint"})
PARTITIONED_TABLE = UNPARTITIONED_TABLE.variant("split", ("part",))


def make_pairs_df(spark, *values):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, values))} AS t(part, value)"
    )


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_replace_overwrites_table_with_snappy_files_regardless_of_session_conf(
    spark, lake, table
):
    session_conf = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.compression.codec": "gzip",
    }
    with overridden(spark, session_conf):
        lake.replace(table, make_pairs_df(spark, (1, 10), (2, 20)))
        assert spark.table(lake.name(table)).count() == 2
        stored_df = lake.replace(table, make_pairs_df(spark, (2, 21)))
    assert stored_df.dtypes == [("part", "bigint"), ("value", "bigint")]
    assert rows(spark.sql(f"SELECT part, value FROM {lake.name(table)}")) == [(2, 21)]
    [file] = list_data_files(lake, table)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize("parts", [3, 40])
@pytest.mark.parametrize("presorted", [False, True])
def test_task_writes_one_file_per_partition_and_preserves_sort_order(
    spark, lake, parts, presorted
):
    input_df = spark.range(400, numPartitions=1).selectExpr(
        f"id % {parts} AS part", "-id AS value"
    )
    stored_df = lake.replace(
        PARTITIONED_TABLE,
        (
            input_df.sortWithinPartitions(*PARTITIONED_TABLE.columns)
            if presorted
            else input_df
        ),
    )
    assert_same_rows(stored_df, input_df)
    values_per_file = [
        pq.read_table(file)["value"].to_pylist()
        for file in list_data_files(lake, PARTITIONED_TABLE)
    ]
    assert len(values_per_file) == parts
    assert not presorted or all(values == sorted(values) for values in values_per_file)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_replace_partitions_clears_target_partition_with_no_input_rows(spark, lake):
    lake.replace(PARTITIONED_TABLE, make_pairs_df(spark, (1, 10), (2, 20), (3, 30)))
    lake.replace_partitions(
        PARTITIONED_TABLE,
        make_pairs_df(spark, (2, 21), (4, 40)),
        [{"part": n} for n in (2, 3, 4)],
    )
    assert_same_rows(lake.read(PARTITIONED_TABLE), [(1, 10), (2, 21), (4, 40)])
    assert spark.table(lake.name(PARTITIONED_TABLE)).count() == 3


@pytest.mark.parametrize("partitions", [None, [{"part": 1}, {"part": 2}]])
def test_next_update_recovers_interrupted_rewrite_exactly_once(spark, lake, partitions):
    doubled_df = lake.replace(
        PARTITIONED_TABLE, make_pairs_df(spark, (1, 10), (1, 11), (2, 20))
    ).selectExpr("part", "2 * value AS value")
    with pytest.raises(Stopped):
        FailingWriteLake(lake, PARTITIONED_TABLE).rewrite(
            PARTITIONED_TABLE, doubled_df, partitions
        )
    assert lake.read(PARTITIONED_TABLE).count() == 1
    with pytest.raises(RuntimeError, match="half rewritten"):
        lake.rewrite(PARTITIONED_TABLE, lake.read(PARTITIONED_TABLE))
    assert_same_rows(
        lake.read_for_update(PARTITIONED_TABLE), [(1, 20), (1, 22), (2, 40)]
    )
    lake.append(PARTITIONED_TABLE, make_pairs_df(spark, (2, 5)))
    assert lake.read_for_update(PARTITIONED_TABLE).count() == 4


def test_replace_discards_interrupted_rewrite(spark, lake):
    with pytest.raises(Stopped):
        FailingWriteLake(lake, UNPARTITIONED_TABLE).rewrite(
            UNPARTITIONED_TABLE, make_pairs_df(spark, (1, 10), (2, 20))
        )
    lake.replace(UNPARTITIONED_TABLE, make_pairs_df(spark, (3, 30)))
    assert rows(lake.read_for_update(UNPARTITIONED_TABLE)) == [(3, 30)]


@pytest.mark.parametrize("write", [Lake.append, Lake.replace_partitions, Lake.replace])
def test_orphaned_task_output_from_killed_job_is_not_committed(spark, lake, write):
    lake.replace(PARTITIONED_TABLE, make_pairs_df(spark, (1, 10)))
    orphaned_task_path = (
        f"{lake.path(PARTITIONED_TABLE)}/_temporary/0/task_202501010000_0001_m_000000"
    )
    PARTITIONED_TABLE.project(make_pairs_df(spark, (9, 90))).write.partitionBy(
        "part"
    ).parquet(orphaned_task_path)
    write(lake, PARTITIONED_TABLE, make_pairs_df(spark, (2, 20)))
    assert_same_rows(
        lake.read(PARTITIONED_TABLE),
        [(2, 20)] if write is Lake.replace else [(1, 10), (2, 20)],
    )


def test_rewrite_with_row_count_mismatch_leaves_table_unchanged(spark, lake):
    stored_df = lake.replace(
        UNPARTITIONED_TABLE, make_pairs_df(spark, (1, 10), (2, 20))
    )
    original_files = list_data_files(lake, UNPARTITIONED_TABLE)
    with pytest.raises(RowCountError):
        lake.rewrite(UNPARTITIONED_TABLE, stored_df.filter("part = 1"), expected_rows=2)
    assert list_data_files(lake, UNPARTITIONED_TABLE) == original_files
    assert not list(local_path(lake.root.path).glob("staging/*"))


def test_rewrite_validates_published_row_count(spark, lake):
    class LossyLake(Lake):
        def _overwrite(self, table, df, partitions):
            super()._overwrite(table, df.limit(1), partitions)

    stored_df = lake.replace(
        UNPARTITIONED_TABLE, make_pairs_df(spark, (1, 10), (2, 20))
    )
    with pytest.raises(RowCountError):
        LossyLake(spark, lake.root.path, lake.database).rewrite(
            UNPARTITIONED_TABLE, stored_df
        )
    assert lake.read_for_update(UNPARTITIONED_TABLE).count() == 2


def test_scratch_space_clears_only_its_own_directories_and_databases(
    spark, lake, monkeypatch
):
    lake.replace(UNPARTITIONED_TABLE, make_pairs_df(spark, (1, 10)))
    scratch_space = ScratchSpace(spark)
    monkeypatch.setattr(ScratchSpace, "of", lambda session: scratch_space)
    scratch_lake = Lake.scratch(spark)
    scratch_lake.replace(
        UNPARTITIONED_TABLE, materialize(make_pairs_df(spark, (2, 20)), "probe")
    )
    scratch_space.clear()
    assert not scratch_space.root.exists() and not spark.catalog.databaseExists(
        scratch_lake.database
    )
    assert rows(spark.table(lake.name(UNPARTITIONED_TABLE))) == [(1, 10)]


def test_replace_does_not_drop_existing_managed_table(spark, lake):
    lake.replace(PARTITIONED_TABLE, make_pairs_df(spark, (1, 10)))
    make_pairs_df(spark, (9, 90)).write.saveAsTable(lake.name(UNPARTITIONED_TABLE))
    with pytest.raises(ValueError, match="external"):
        lake.replace(UNPARTITIONED_TABLE, make_pairs_df(spark, (1, 10)))
    assert rows(spark.table(lake.name(UNPARTITIONED_TABLE))) == [(9, 90)]


def test_lake_supports_special_characters_in_root_path(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "o'clock lake"), "odd_folder")
    assert not lake.exists(PARTITIONED_TABLE)
    lake.replace(PARTITIONED_TABLE, make_pairs_df(spark, (1, 10), (2, 20)))
    lake.rewrite(
        PARTITIONED_TABLE,
        lake.read(PARTITIONED_TABLE).filter("part = 1"),
        [{"part": 1}, {"part": 2}],
    )
    assert lake.exists(PARTITIONED_TABLE)
    assert rows(spark.sql("SELECT part, value FROM odd_folder.flat_split")) == [(1, 10)]


def test_read_note_returns_empty_dict_for_truncated_json(lake):
    (lake.root / "notes/job.json").write_text('{"step": ')
    assert lake.read_note("job") == {}


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert local_path(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_context = SimpleNamespace(
        master=master, applicationId=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=mock_context, conf={}), "probe"
        )


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    results = []

    def fail():
        raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(spark, fail, lambda: results.append(spark.range(5).count()))
    assert results == [5]


def test_shared_override_stays_active_until_last_overlapping_context_exits(spark):
    override = SharedOverride({"meterlake.probe": "on"})
    first_entered = Event()
    second_entered = Event()
    first_exited = Event()

    def first_worker():
        with pytest.raises(Stopped), override.applied(spark):
            first_entered.set()
            assert second_entered.wait(30)
            raise Stopped
        first_exited.set()

    def second_worker():
        assert first_entered.wait(30)
        with override.applied(spark):
            second_entered.set()
            assert first_exited.wait(30)
            return spark.conf.get("meterlake.probe", None)

    assert run_concurrently(spark, first_worker, second_worker) == [None, "on"]
    assert spark.conf.get("meterlake.probe", None) is None
