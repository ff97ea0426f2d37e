"""Shared helpers for building test inputs and comparing results."""

import hashlib
import io
import json
import re
import tempfile
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyvault.schemas import TABLE_SCHEMAS
from tallyvault.sources.files import Location, get_java_class

day = date.fromisoformat


def uid(label: str) -> str:
    """Return a deterministic UUID derived from `label`."""
    return str(uuid.UUID(hashlib.md5(label.encode()).hexdigest()))


def make_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def generate_transactions(spark, num_rows: int) -> DataFrame:
    """Generate synthetic transactions for `num_rows` / 20 users, one per user per day for 20 consecutive days."""
    return spark.range(0, num_rows, numPartitions=4).selectExpr(
        "md5(string(id)) AS transaction_id",
        "date_add(DATE '2024-01-20', int(id % 20)) AS date",
        "string(id DIV 20) AS user_id",
        "false AS is_blocked",
        "1 AS transaction_amount",
        "1 AS transaction_category_id",
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Append one Parquet file with the given rows to each named table in `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        Counter(rows_of(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def measured(spark):
    """Yield a Counter that is populated with Spark metrics when the block exits.

    The metrics come from an event log covering only that block: `rows_read`, `rows_shuffled`, `bytes_shuffled`,
    `python_plans` (physical plans that use Python or Arrow) and `largest_task` (most shuffle rows read by one task).
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = get_java_class(spark, "java.net.URI")(Path(log_dir).as_uri())
        attempt_id = sc.applicationAttemptId()
        listener_class = get_java_class(
            spark, "org.apache.spark.scheduler.EventLoggingListener"
        )
        listener = listener_class(
            "events", attempt_id, log_uri, log_conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            metrics["python_plans"] += bool(
                re.search("Arrow|Python", event.get("physicalPlanDescription", ""))
            )
            if task_metrics := event.get("Task Metrics"):
                metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["largest_task"] = max(
                    metrics["largest_task"],
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"],
                )


class SimulatedCrash(Exception):
    pass


def run_with_crashes(monkeypatch, job) -> tuple[DataFrame, int]:
    """Retry `job` until it completes, injecting one crash just before each output or table version is committed.

    Returns the job's result and the number of restarts.
    """
    original_rename = Location.rename
    crashed_targets = set()

    def crash_on_first_rename(source, target):
        if str(target) not in crashed_targets and target.parent.name != "replaced":
            assert (
                len(crashed_targets) < 15
            ), "the job makes no progress from one restart to the next"
            crashed_targets.add(str(target))
            raise SimulatedCrash("simulated stop")
        original_rename(source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Location, "rename", crash_on_first_rename)
        while True:
            try:
                return job(), len(crashed_targets)
            except Exception as error:
                if "simulated stop" not in str(error):
                    raise
