"""Tests for running the core jobs on catalog tables."""

import re
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, rand, spark_partition_id

from tallyvault import cli
from tallyvault.errors import JobError, SchemaError
from tallyvault.operators import colocated, report
from tallyvault.plans import features_sql, history_sql, report_sql
from tallyvault.plans.warehouse import build_warehouse, run_job_on_named_tables
from tallyvault.plans.warehouse_sql import WAREHOUSE_TOTALS
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, TRANSACTIONS_SCHEMA
from tallyvault.sources.catalog import BucketSpec, CatalogTable
from tallyvault.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    measured,
    get_query_plan,
    rows_of,
    run_with_crashes,
)


@pytest.fixture
def database() -> str:
    return f"test_{uuid4().hex}"


def test_interrupted_load_resumes_and_rerun_is_noop(
    spark, odd_dir, small_dir, database, tmp_path, monkeypatch
):
    totals, _ = run_with_crashes(
        monkeypatch, lambda: build_warehouse(spark, odd_dir, str(tmp_path), database)
    )
    assert_matches_sql(totals, WAREHOUSE_TOTALS, odd_dir)
    assert_matches_sql(
        build_warehouse(spark, small_dir, str(tmp_path), database),
        WAREHOUSE_TOTALS,
        odd_dir,
    )
    assert not spark.read.parquet(
        f"{tmp_path}/quarantine/{database}.transactions"
    ).isEmpty()


def test_jobs_run_on_existing_tables(spark, small_dir, database, tmp_path):
    spark.sql(f"CREATE DATABASE {database}")
    for source in ("bank_users", "bank_transactions", "dim_dep_agreement"):
        read_table(spark, small_dir, source).write.saveAsTable(
            f"{database}.{source.removeprefix('bank_')}"
        )
    build_warehouse(spark, str(tmp_path), database=database)
    assert_matches_sql(
        spark.table(f"{database}.result"),
        report_sql.CATEGORY_REPORT_INNER_JOIN,
        small_dir,
    )
    assert_matches_sql(
        spark.table(f"{database}.trailing_count"),
        features_sql.TRAILING_COUNT,
        small_dir,
    )
    assert_matches_sql(
        spark.table(f"{database}.dim_dep_agreement_compacted"),
        history_sql.COMPACT_HISTORY,
        small_dir,
    )


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"\) Exchange\nInput .*\nArguments: (.*)", get_query_plan(df))


def test_non_skewed_users_avoid_shuffle_after_tables_are_reregistered(
    spark, small_dir, database, tmp_path, as_if_large
):
    build_warehouse(spark, small_dir, str(tmp_path), database, buckets=3)
    for name in ("users", "transactions"):
        spark.sql(f"DROP TABLE {database}.{name}")
    totals = build_warehouse(
        spark, str(tmp_path / "no inputs"), str(tmp_path), database
    )
    assert_matches_sql(totals, WAREHOUSE_TOTALS, small_dir)

    users_df = spark.table(f"{database}.users")
    transactions_df = spark.table(f"{database}.transactions")
    non_skewed_df, skewed_df = colocated.split_heavy_users(transactions_df)
    assert (
        not non_skewed_df.isEmpty()
        and not skewed_df.isEmpty()
        and non_skewed_df.join(skewed_df, "user_id").isEmpty()
    )
    assert "SortMergeJoin" in get_query_plan(non_skewed_df.join(users_df, "user_id"))
    assert get_shuffle_keys(non_skewed_df.join(users_df, "user_id")) == []
    for totals in (report.category_report, report.inner_join_report):
        (category_partitioning,) = get_shuffle_keys(totals(non_skewed_df, users_df))
        assert "user_id" not in category_partitioning
    features_df = colocated.trailing_count(non_skewed_df)
    with measured(spark) as metrics:
        assert features_df.collect()
    assert metrics["rows_shuffled"] == 0


def test_skewed_user_is_written_and_read_by_multiple_tasks(
    spark, database, as_if_large
):
    df = spark.range(0, 9_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'heavy', string(id)) AS user_id", "id"
    )
    spark.sql(f"CREATE DATABASE {database}")
    table = CatalogTable(spark, f"{database}.rows")
    layout = BucketSpec(8, ["user_id"], [colocated.HEAVY_USER_COLUMN])
    table.create_from_folder(lambda: colocated.with_heavy_users_apart(df, 8), layout)
    non_skewed_df, skewed_df = colocated.split_heavy_users(table.read())
    assert non_skewed_df.select(input_file_name()).distinct().count() == 8
    task_counts = (
        skewed_df.withColumn("task", spark_partition_id())
        .groupBy("user_id", "task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in task_counts) == 3_000
        and max(row["count"] for row in task_counts) < 1_000
    )


@pytest.fixture
def named(spark, small_dir, database):
    """Create the tables `people` and `payments` (with an extra column) and return a job runner for their database."""
    spark.sql(f"CREATE DATABASE {database}")
    transactions_df = read_table(spark, small_dir, "bank_transactions")
    reordered_df = transactions_df.select(
        *[col(c).alias(c.upper()) for c in reversed(transactions_df.columns)]
    )
    reordered_df.withColumn(
        colocated.HEAVY_USER_COLUMN, rand(0) < 0.5
    ).write.saveAsTable(f"{database}.payments")
    read_table(spark, small_dir, "bank_users").write.saveAsTable(f"{database}.people")

    def run(job_name: str, inputs: list[str], output: str = "output"):
        return run_job_on_named_tables(
            spark, job_name, [f"{database}.{n}" for n in inputs], f"{database}.{output}"
        )

    return run


def list_table_names(spark, database: str) -> list[str]:
    return sorted(table.name for table in spark.catalog.listTables(database))


def test_job_on_named_tables_creates_output_only_if_absent(
    spark, small_dir, database, named
):
    first_run_rows = rows_of(named("category_report", ["payments", "people"]))
    assert_matches_sql(
        spark.table(f"{database}.output"), report_sql.CATEGORY_REPORT, small_dir
    )
    spark.sql(f"TRUNCATE TABLE {database}.people")
    assert rows_of(named("category_report", ["payments", "people"])) == first_run_rows
    spark.sql(f"DROP TABLE {database}.output")
    rerun_df = named("category_report", ["payments", "people"])
    assert rows_of(rerun_df) == [(f"{database}.output", "category_report", 0, 0)]


def test_failed_or_interrupted_run_leaves_no_output_table(
    spark, database, named, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    spark.sql(
        f"CREATE TABLE {database}.retyped USING parquet AS SELECT 1 AS user_id, true AS is_active"
    )
    for job_name, inputs, error_pattern in [
        ("category_report", ["payments", "nobody"], "there is no table .*nobody"),
        (
            "category_report",
            ["payments", "retyped"],
            "retyped.user_id should be string but is int",
        ),
        ("category_report", ["payments"], "transactions, users"),
        (
            "trailing_count",
            ["people"],
            "people has no column transaction_id; .*people has no column date",
        ),
        ("trailing_count", ["payments`; DROP TABLE x"], "is not a name"),
        ("other", ["payments"], "choose a job"),
    ]:
        with pytest.raises(JobError, match=error_pattern):
            named(job_name, inputs)
    monkeypatch.setattr(CatalogTable, "_take_over", simulate_crash)
    with pytest.raises(SimulatedCrash):
        named("trailing_count", ["payments"])
    assert list_table_names(spark, database) == ["payments", "people", "retyped"]


@pytest.mark.parametrize("few_files", [32, 0], ids=["on_the_spot", "on_executors"])
@pytest.mark.parametrize("place", ["loads/batch=2", "elsewhere/batch=1"])
def test_column_missing_from_one_file_fails_only_jobs_that_require_it(
    spark, small_dir, database, named, tmp_path, monkeypatch, few_files, place
):
    monkeypatch.setattr("tallyvault.sources.footers.FEW_FILES", few_files)
    base_dir = tmp_path / "é 1+1"
    arrow_table = pq.read_table(f"{small_dir}/bank_transactions.parquet")
    table_ddl = f"({TRANSACTIONS_SCHEMA.toDDL()}, batch int) USING parquet PARTITIONED BY (batch)"
    spark.sql(f"CREATE TABLE {database}.loads {table_ddl} LOCATION '{base_dir}/loads'")
    # The file missing `is_blocked` is synthetic test data.
    for batch, folder, data in [
        (1, "loads/batch=1", arrow_table),
        (2, place, arrow_table.drop_columns("is_blocked")),
    ]:
        spark.sql(
            f"ALTER TABLE {database}.loads ADD PARTITION (batch = {batch}) LOCATION '{base_dir / folder}'"
        )
        pq.write_table(data, base_dir / folder / "part.parquet")
    with pytest.raises(
        SchemaError,
        match=f"loads.is_blocked should be boolean but is missing in .*{place}/part",
    ):
        named("category_report", ["loads", "people"])
    assert list_table_names(spark, database) == ["loads", "payments", "people"]
    assert named("trailing_count", ["loads"]).first().row_count > 0


def test_schema_validation_accepts_partition_default_and_widened_columns(
    spark, small_dir, database, named, tmp_path
):
    unblocked_df = (
        read_table(spark, small_dir, "bank_transactions")
        .filter("NOT is_blocked")
        .drop("is_blocked")
    )
    unblocked_df.write.partitionBy(CATEGORY_COL).parquet(f"{tmp_path}/old")
    table_ddl = f"(user_id string, {AMOUNT_COL} bigint, {CATEGORY_COL} int) USING parquet PARTITIONED BY ({CATEGORY_COL})"
    spark.sql(f"CREATE TABLE {database}.old {table_ddl} LOCATION '{tmp_path}/old'")
    spark.sql(f"ALTER TABLE {database}.old ADD COLUMN is_blocked boolean DEFAULT false")
    spark.catalog.recoverPartitions(f"{database}.old")
    spark.sql(f"CREATE VIEW {database}.members AS SELECT * FROM {database}.people")
    named("category_report", ["old", "members"])
    assert_matches_sql(
        spark.table(f"{database}.output"), report_sql.CATEGORY_REPORT, small_dir
    )


def test_cli_accepts_qualified_and_unqualified_table_names(
    spark, small_dir, database, named, capsys
):
    options = f"--job-name trailing_count --input-tables {database}.payments --output-table of_{database}"
    assert cli.main(["run_job_on_named_tables", *options.split()]) == 0
    assert f"of_{database}" in capsys.readouterr().out
    assert_matches_sql(
        spark.table(f"of_{database}"), features_sql.TRAILING_COUNT, small_dir
    )
