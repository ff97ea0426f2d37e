"""Tests for table publishing, versioned tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType

from tallyvault.errors import JobError, SchemaError
from tallyvault.incremental.keyed import KeyedTable
from tallyvault.plans.report import category_report
from tallyvault.schemas import build_schema
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import (
    ScratchSpace,
    releasing_scratch,
    run_stages,
    shared_folder,
)
from tallyvault.sources.tables import (
    create_table_if_absent,
    publish_table,
    publishing,
    read_table,
)
from tallyvault.sources.versioned import (
    KEEP_VERSIONS_SETTING,
    VersionedTable,
    read_versioned,
)
from tallyvault.streaming.reports import stream_category_report
from tallyvault.streaming.transactions import stream_trailing_count
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    make_df,
    settings,
    write_tables,
)

SCHEMA = build_schema(date=DateType(), value=LongType())
FIRST = day("2024-01-01")
SECOND = day("2024-01-02")


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_failed_write_preserves_previous_output(spark, location, tmp_path):
    publish_table(location, spark.range(3))
    with pytest.raises(SimulatedCrash), publishing(location) as path:
        spark.range(5).write.parquet(path)
        raise SimulatedCrash
    assert spark.read.parquet(str(location)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_publish_archives_replaced_output(spark, location, tmp_path):
    publish_table(location, spark.range(3))
    assert publish_table(location, spark.range(5)).count() == 5
    (archived_path,) = (tmp_path / "replaced").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 3


@pytest.mark.parametrize("is_killed", [False, True])
def test_crash_between_renames_preserves_previous_output(
    spark, location, monkeypatch, is_killed
):
    publish_table(location, spark.range(3))
    original_rename = Location.rename

    def crash_on_rename_to_output(source, target):
        if str(target) == str(location) and (is_killed or "pending" in str(source)):
            raise SimulatedCrash
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "rename", crash_on_rename_to_output)
        publish_table(location, spark.range(5))
    assert location.exists() != is_killed
    assert create_table_if_absent(location, lambda: spark.range(7)).count() == 3
    assert publish_table(location, spark.range(5)).count() == 5


def test_compaction_limits_folder_count_and_skips_large_folder(
    spark, location, monkeypatch
):
    monkeypatch.setattr("tallyvault.sources.versioned.MAX_FOLDERS", 3)
    table = VersionedTable(location, SCHEMA)
    initial_rows = [(FIRST, value) for value in range(20_000)]
    table.append_and_fold(make_df(spark, initial_rows, SCHEMA), 0)
    for step in (1, 2, 3, 3, 4, 5, 6):
        table.append_and_fold(make_df(spark, [(SECOND, step)], SCHEMA), step)
        assert len(table.folders) <= 3 and table.folders[0].startswith("write=v1-")
    assert_same_rows(
        table.read(), initial_rows + [(SECOND, step) for step in range(1, 7)]
    )


def test_compacts_only_partitions_over_folder_limit(spark, location, monkeypatch):
    monkeypatch.setattr("tallyvault.sources.versioned.MAX_FOLDERS", 2)
    table = VersionedTable(location, SCHEMA, "date")
    batches = [[(FIRST, 0), (None, 0)], [(None, 1)], [(None, 2)]]
    for step, rows in enumerate(batches):
        table.append_and_fold(make_df(spark, rows, SCHEMA), step)
    assert [folder.partition("-")[0] for folder in table.folders] == [
        "write=v1",
        "write=v4",
    ]
    assert_same_rows(table.read(), [row for rows in batches for row in rows])


def test_replace_partitions_can_empty_targets_and_preserves_others(spark, location):
    table = VersionedTable(location, SCHEMA, "date")
    assert not table.exists and table.read().dtypes == [
        ("date", "date"),
        ("value", "bigint"),
    ]
    table.replace(make_df(spark, [(FIRST, 1), (SECOND, 2), (None, 3)], SCHEMA))
    snapshot_df = table.read()
    untouched_files = table.read([FIRST]).inputFiles()
    table.replace_partitions(make_df(spark, [(None, 4)], SCHEMA), [SECOND, None])
    reopened = VersionedTable(location, SCHEMA, "date")
    assert_same_rows(reopened.read(), [(FIRST, 1), (None, 4)])
    assert reopened.read([FIRST]).inputFiles() == untouched_files
    assert_same_rows(snapshot_df, [(FIRST, 1), (SECOND, 2), (None, 3)])


def test_append_is_idempotent_per_step(spark, location):
    for step in (0, 0, 1, 0, 1):
        VersionedTable(location, SCHEMA).append(
            make_df(spark, [(FIRST, step)], SCHEMA), step
        )
    assert_same_rows(VersionedTable(location, SCHEMA).read(), [(FIRST, 0), (FIRST, 1)])
    assert_same_rows(VersionedTable(location, SCHEMA).read_after(0), [(FIRST, 1)])


def test_stale_writer_fails_on_commit_conflict(spark, location):
    first_writer = VersionedTable(location, SCHEMA)
    stale_writer = VersionedTable(location, SCHEMA)
    first_writer.append(make_df(spark, [(FIRST, 1)], SCHEMA))
    with pytest.raises(OSError):
        stale_writer.append(make_df(spark, [(FIRST, 2)], SCHEMA))
    assert_same_rows(VersionedTable(location, SCHEMA).read(), [(FIRST, 1)])


def test_reopening_table_with_different_partitioning_or_schema_fails(spark, location):
    VersionedTable(location, SCHEMA, "date").append(make_df(spark, [], SCHEMA))
    with pytest.raises(SchemaError, match="stored by date"):
        VersionedTable(location, SCHEMA, "value")
    with pytest.raises(SchemaError, match="has the columns date, value"):
        VersionedTable(location, SCHEMA[:1], "date")


def test_retention_removes_only_superseded_folders_from_same_run(spark, location):
    VersionedTable(location, SCHEMA).replace(make_df(spark, [(FIRST, 0)], SCHEMA))
    table = VersionedTable(location, SCHEMA)
    with settings(spark, {KEEP_VERSIONS_SETTING: "1"}):
        for value in range(1, 5):
            table.replace(make_df(spark, [(FIRST, value)], SCHEMA))
    assert [name.partition("-")[0] for name in location.glob("write=*")] == [
        "write=v1",
        "write=v4",
        "write=v5",
    ]
    assert_same_rows(
        table.read_previous().union(table.read()), [(FIRST, 3), (FIRST, 4)]
    )


@pytest.mark.parametrize("size", [1, 5000])
def test_keyed_table_and_downstream_table_stay_correct_across_compaction(
    spark, location, monkeypatch, size
):
    monkeypatch.setattr("tallyvault.incremental.keyed.MAX_LAYERS", 2)
    schema, expected = build_schema(key=LongType(), value=LongType()), {}
    table, downstream = (
        KeyedTable(location / name, schema, "key") for name in ("all", "positive")
    )
    for step, upserts in enumerate(
        [dict.fromkeys(range(size), 1), {0: -1, 1: 2}, {1: -2}, {0: 3, 2: None}, {1: 4}]
    ):
        table.put(make_df(spark, upserts.items(), schema), step)
        expected |= upserts
        if step != 2:
            downstream.follow(table, col("value") > 0)
            assert_same_rows(
                downstream.read(),
                [(key, value) for key, value in expected.items() if (value or 0) > 0],
            )
    assert_same_rows(read_versioned(spark, f"{location}/all"), expected.items())
    assert any("write=v1-" in path for path in table.read().inputFiles()) == (
        size == 5000
    )


@pytest.mark.parametrize("job", [category_report, stream_category_report])
def test_missing_column_raises_schema_error(spark, small_dir, tmp_path, job):
    transactions_df = spark.read.parquet(f"{small_dir}/bank_transactions.parquet")
    transactions_df.drop("is_blocked").write.parquet(
        f"{tmp_path}/bank_transactions.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="bank_transactions.is_blocked should be boolean but is missing in .*/part-",
    ):
        job(spark, write_tables(tmp_path, bank_users=[]))


def test_schema_validation_does_not_trigger_spark_job(spark, tmp_path):
    data_dir = write_tables(tmp_path / "100% odd é+name", bank_users=[("ann", True)])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "column check")
    users_df = read_table(spark, data_dir, "bank_users")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(users_df, [("ann", True)])
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("column check") == []


def test_read_table_accepts_partition_columns_and_rejects_missing_table(
    spark, small_dir, tmp_path
):
    users_df = read_table(spark, small_dir, "bank_users")
    users_df.write.partitionBy("is_active").parquet(f"{tmp_path}/bank_users.parquet")
    assert_same_rows(read_table(spark, str(tmp_path), "bank_users"), users_df)
    with pytest.raises(SchemaError, match="user_feed cannot be read"):
        read_table(spark, str(tmp_path), "user_feed")


def test_scratch_space_uses_shared_folder_and_is_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        scratch_dir = Path(urlparse(str(scratch)).path)
        assert scratch_dir.parent == Path(urlparse(shared_folder(spark)).path)
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


@pytest.fixture
def stored_tables(tmp_path, monkeypatch):
    """Isolate the shared scratch folder for this test and return a function that counts its tables."""
    monkeypatch.setattr(
        "tallyvault.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    return lambda: len(list(tmp_path.glob("shared/*/*/_SUCCESS")))


def test_scratch_space_is_released_by_innermost_enclosing_context(spark, stored_tables):
    unscoped_scratch = ScratchSpace(spark)
    with releasing_scratch():
        outer_df = ScratchSpace(spark).store(spark.range(3))
        with releasing_scratch():
            result_df = unscoped_scratch.store(ScratchSpace(spark).store(outer_df))
            assert stored_tables() == 3
        assert stored_tables() == 2
    assert stored_tables() == 1 and result_df.count() == 3


def test_run_stages_retains_only_stage_input_and_cleans_up_on_failure(
    spark, stored_tables
):
    table_counts = []

    def add_one(df):
        table_counts.append(stored_tables())
        return ScratchSpace(spark).store(df).selectExpr("id + 1 AS id")

    def simulate_crash(df):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_stages(spark.range(2), [add_one, simulate_crash])
    assert_same_rows(run_stages(spark.range(2), [add_one] * 4), [(4,), (5,)])
    assert table_counts == [0, 0, 1, 1, 1] and stored_tables() == 1


def test_stream_deletes_scratch_tables_of_completed_batches(
    spark, odd_dir, as_if_large, tmp_path, stored_tables
):
    assert not stream_trailing_count(
        spark, odd_dir, str(tmp_path / "out"), stored_by="month"
    ).isEmpty()
    assert (tmp_path / "shared").exists() and stored_tables() == 0


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
