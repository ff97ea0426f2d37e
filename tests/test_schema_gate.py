"""Tests that every file in a table is validated against the declared schema. The corrupt files are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyvault.errors import SchemaError
from tallyvault.plans.quality import table_schema_gate
from tallyvault.plans.report import category_report
from tallyvault.schemas import TRANSACTIONS_SCHEMA, USER_FEED_SCHEMA
from tallyvault.sources.files import Location
from tallyvault.sources.footers import DeclaredTable
from tallyvault.sources.tables import get_declared_table, read_table
from tallyvault.streaming.runner import LandingZone
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    measured,
    rows_of,
    write_tables,
)


@pytest.fixture(params=["on_the_spot", "on_executors"])
def either_way(request, monkeypatch):
    if request.param == "on_executors":
        monkeypatch.setattr("tallyvault.sources.footers.FEW_FILES", 0)
        monkeypatch.delattr(Location, "read_tail")


def make_transactions_for_day(day_of_month: int) -> pa.Table:
    rows = [
        ("t", day(f"2024-01-{day_of_month:02}"), "ann", is_blocked, 10, 1)
        for is_blocked in (False, False, True)
    ]
    return make_arrow_table(rows, TRANSACTIONS_SCHEMA)


def replace_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return table.drop_columns(name).append_column(name, values)


def write_input_files(base_dir: Path, files: list[pa.Table | bytes]) -> str:
    table_dir = base_dir / "in 100% é+" / "bank_transactions.parquet"
    table_dir.mkdir(parents=True)
    for index, content in enumerate(files):
        path = table_dir / f"part {index:02}+%.parquet"
        (
            path.write_bytes(content)
            if isinstance(content, bytes)
            else pq.write_table(content, path)
        )
    return write_tables(table_dir.parent, bank_users=[("ann", True)])


@pytest.mark.parametrize(
    "n_files, place", [(3, 0), (3, 1), (3, 2), (40, 0), (40, 17), (40, 39)]
)
def test_missing_column_in_any_file_fails_the_job(spark, tmp_path, n_files, place):
    files = [
        make_transactions_for_day(1).drop_columns(["is_blocked"] * (index == place))
        for index in range(n_files)
    ]
    data_dir = write_input_files(tmp_path, files)
    error_pattern = (
        rf"is_blocked should be boolean but is missing in .*part {place:02}\+%"
    )
    with pytest.raises(SchemaError, match=error_pattern):
        category_report(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(SchemaError, match=error_pattern):
        table_schema_gate(spark, data_dir, str(tmp_path / "out"), enforce=True)
    assert not (tmp_path / "out").exists()


def test_each_file_schema_is_validated_independently(spark, tmp_path, either_way):
    files = [
        make_transactions_for_day(1)
        .select(TRANSACTIONS_SCHEMA.names[::-1])
        .append_column("extra", pa.array([{"a": [1]}] * 3)),
        make_transactions_for_day(1).rename_columns(
            [name.upper() for name in TRANSACTIONS_SCHEMA.names]
        ),
        replace_column(
            make_transactions_for_day(2), "is_blocked", pa.nulls(3, pa.bool_())
        ),
        replace_column(
            make_transactions_for_day(3),
            "user_id",
            pa.array(["ann"] * 3, pa.large_string()).dictionary_encode(),
        ),
        make_transactions_for_day(4),
        replace_column(
            pa.concat_tables(
                [make_transactions_for_day(4), make_transactions_for_day(5)]
            ),
            "transaction_amount",
            pa.array([1] * 6, pa.uint64()),
        ),
        make_transactions_for_day(6).drop_columns(["user_id", "is_blocked"]),
        replace_column(make_transactions_for_day(7), "date", pa.array(["soon"] * 3)),
        make_transactions_for_day(8).drop_columns("user_id").slice(0, 0),
        b"cut off PAR1",
        b"",
    ]
    assert_same_rows(
        table_schema_gate(
            spark, write_input_files(tmp_path, files), str(tmp_path / "out")
        ),
        [
            (day("2024-01-01"), "passed", None, 6, 40),
            (day("2024-01-02"), "passed", None, 3, 0),
            (day("2024-01-03"), "passed", None, 3, 20),
            (day("2024-01-04"), "wrong_type", "transaction_amount", 6, None),
            (day("2024-01-05"), "wrong_type", "transaction_amount", 3, None),
            (day("2024-01-06"), "missing_column", "user_id", 3, None),
            (None, "unreadable", None, 3, None),
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/files_with_wrong_schema").orderBy(
        "file_path"
    )
    assert rows_of(rejected_df.select("verdict", "column_name")) == [
        ("wrong_type", "transaction_amount"),
        ("missing_column", "user_id"),
        ("wrong_type", "date"),
        ("missing_column", "user_id"),
        ("unreadable", None),
    ]


def test_schema_validation_does_not_scan_data_rows(spark, tmp_path, either_way):
    data_dir = write_input_files(
        tmp_path, [pa.concat_tables([make_transactions_for_day(1)] * 500)] * 4
    )
    with measured(spark) as metrics:
        read_table(spark, data_dir, "bank_transactions")
    assert metrics["rows_read"] < 20


def test_partition_columns_are_discovered_only_below_table_root(
    spark, tmp_path, either_way
):
    nested_data_dir = write_input_files(
        tmp_path / "is_blocked=false",
        [make_transactions_for_day(1).drop_columns("is_blocked")],
    )
    with pytest.raises(SchemaError, match="is_blocked"):
        read_table(spark, nested_data_dir, "bank_transactions")
    pq.write_to_dataset(
        make_transactions_for_day(1),
        tmp_path / "bank_transactions.parquet",
        ["date", "is_blocked"],
    )
    assert (
        read_table(spark, str(tmp_path), "bank_transactions")
        .filter("NOT is_blocked")
        .count()
        == 2
    )


def write_table_layout(base_dir: Path, files: dict[str, pa.Table | bytes]) -> str:
    data_dir = write_input_files(base_dir, [])
    for relative_path, content in files.items():
        path = Path(data_dir, "bank_transactions.parquet", relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        (
            path.write_bytes(content)
            if isinstance(content, bytes)
            else pq.write_table(content, path)
        )
    return data_dir


@pytest.mark.parametrize(
    "names, message",
    [
        (
            ["a.parquet", "late/b.parquet"],
            "where no scan of it looks in .*/late/b.parquet$",
        ),
        (
            ["2023/a.parquet", "2024/b.parquet"],
            r"/2023/a.parquet \(2 files are refused in all\)",
        ),
        (
            ["a.parquet", "batch=1/b.parquet"],
            "where no scan of it looks in .*transactions.parquet/a.parquet$",
        ),
        (
            ["batch=1/a.parquet", "late/b.parquet"],
            "(?s)folders of bank_transactions do not agree.*/late",
        ),
    ],
    ids=[
        "in_a_subfolder",
        "only_in_subfolders",
        "beside_partitions",
        "in_a_folder_beside_partitions",
    ],
)
def test_data_files_skipped_by_scan_fail_the_job(
    spark, tmp_path, either_way, names, message
):
    data_dir = write_table_layout(
        tmp_path, dict.fromkeys(names, make_transactions_for_day(1))
    )
    with pytest.raises(SchemaError, match=message):
        category_report(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(SchemaError, match=message):
        LandingZone(spark, data_dir, 1).watch("bank_transactions")
    assert not (tmp_path / "out").exists()


def test_misplaced_file_is_reported_unless_empty_or_hidden(spark, tmp_path, either_way):
    ignored_files = {
        "notes/a.txt": b"a note",
        "late/none.parquet": make_transactions_for_day(3).slice(0, 0),
        "_old/b.parquet": make_transactions_for_day(4),
    }
    data_dir = write_table_layout(
        tmp_path,
        {
            "a.parquet": make_transactions_for_day(1),
            "late/b.parquet": make_transactions_for_day(2).slice(1),
            **ignored_files,
        },
    )
    assert_same_rows(
        table_schema_gate(spark, data_dir, str(tmp_path / "out")),
        [
            (day("2024-01-01"), "passed", None, 3, 20),
            (None, "misplaced", None, 2, None),
        ],
    )
    (rejected,) = spark.read.parquet(
        f"{tmp_path}/out/files_with_wrong_schema"
    ).collect()
    assert rejected.file_path.endswith("/late/b.parquet")


def test_timestamp_is_rejected_for_timestamp_ntz_column(
    spark, small_dir, tmp_path, scratch
):
    feed_df = read_table(spark, small_dir, "user_feed")
    feed_df.withColumn(
        "received_at", feed_df.received_at.cast("timestamp")
    ).write.parquet(f"{tmp_path}/feed")
    verdicts_df = DeclaredTable(
        Location(spark, f"{tmp_path}/feed"), USER_FEED_SCHEMA, "feed"
    ).verdicts(scratch)
    assert rows_of(verdicts_df.select("problem")) == [
        ("feed.received_at should be timestamp_ntz but is timestamp",)
    ]


def test_validates_files_on_hadoop_only_filesystems(
    spark, tmp_path, scratch, monkeypatch
):
    monkeypatch.setattr("tallyvault.sources.footers.FILES_AT_A_TIME", 25)
    data_dir = write_input_files(
        tmp_path,
        [make_transactions_for_day(1)] * 39
        + [make_transactions_for_day(1).drop_columns("date")],
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.gate.link./mounted", tmp_path.as_uri()
    )
    table = get_declared_table(
        spark, f"viewfs://gate/mounted/{Path(data_dir).name}", "bank_transactions"
    )
    assert_same_rows(
        table.verdicts(scratch).groupBy("verdict").count(),
        [("passed", 39), ("missing_column", 1)],
    )


@pytest.mark.parametrize("n_files", [1, 40])
def test_running_stream_fails_before_ingesting_file_with_missing_column(
    spark, tmp_path, n_files
):
    data_dir = write_input_files(tmp_path, [make_transactions_for_day(1)] * n_files)
    batch_counts = []

    def process_batch_and_add_invalid_file(batch_df, batch_id):
        assert not batch_counts, "the file without the column reached a batch"
        batch_counts.append(batch_df.count())
        pq.write_table(
            make_transactions_for_day(2).drop_columns("is_blocked"),
            tmp_path / "late.parquet",
        )
        (tmp_path / "late.parquet").rename(
            f"{data_dir}/bank_transactions.parquet/late.parquet"
        )

    landing_zone = LandingZone(spark, data_dir, n_files)
    checkpoint = Location(spark, f"{tmp_path}/checkpoint")
    with pytest.raises(
        StreamingQueryException,
        match="is_blocked should be boolean but is missing in .*late.parquet",
    ):
        landing_zone.run_batches(
            landing_zone.watch("bank_transactions"),
            process_batch_and_add_invalid_file,
            checkpoint,
            "100 milliseconds",
        )
    assert batch_counts == [3 * n_files]
