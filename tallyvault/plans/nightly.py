"""Nightly entry points: a full run of the three core jobs, or an incremental refresh of all tables from the feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tallyvault.errors import JobError
from tallyvault.incremental.warehouse import SCHEMAS, Snapshot, Warehouse
from tallyvault.operators.differences import count_changes
from tallyvault.operators.feeds import has_transaction_id, is_usable_status
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.skew import get_task_count
from tallyvault.operators.timeline import is_placeable
from tallyvault.plans import features, history, report
from tallyvault.schemas import OPEN_END_DATE
from tallyvault.session import default_settings, get_shuffle_partitions, timed
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import resolve_output_folder, releasing_scratch
from tallyvault.sources.tables import (
    check_schemas,
    is_published,
    publish_table,
    read_table,
)


@dataclass(frozen=True)
class CoreJob:
    """A core job definition. `run` returns the job's published output, building it only if it does not exist.

    `control_total` is a SQL aggregate expression over that output, used to compare runs.
    """

    inputs: tuple[str, ...]
    run: Callable[[SparkSession, str, str], DataFrame]
    control_total: str


def _get_or_create_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    target = Location(spark, output_dir) / "category_report"
    return (
        report.read_report(target)
        if is_published(target)
        else report.category_report(spark, data_dir, output_dir)
    )


CORE_JOBS = {
    "category_report": CoreJob(
        ("bank_transactions", "bank_users"), _get_or_create_report, "sum(sum_amount)"
    ),
    "trailing_count": CoreJob(
        ("bank_transactions",), features.trailing_count, "sum(total)"
    ),
    "compact_history": CoreJob(
        ("dim_dep_agreement",),
        history.compact_history,
        f"count_if(actual_to_dt = DATE '{OPEN_END_DATE}')",
    ),
}


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = tuple(CORE_JOBS),
) -> DataFrame:
    """Run the report, feature and compaction jobs, and return a row count and control total for each output.

    Input schemas are validated before any job starts. Outputs are published atomically, so a
    restart skips completed jobs and reruns the rest. Writes the summary to `run_summary`.
    """
    selected_jobs = {name: job for name, job in CORE_JOBS.items() if name in jobs}
    if not selected_jobs or set(jobs) - set(selected_jobs):
        raise JobError(f"choose jobs from {', '.join(CORE_JOBS)}")
    check_schemas(
        spark,
        data_dir,
        sorted({table for job in selected_jobs.values() for table in job.inputs}),
    )
    output = resolve_output_folder(spark, output_dir)
    summaries = []
    for name, job in selected_jobs.items():
        with timed(name):
            result = job.run(spark, data_dir, str(output))
        control_total = zeroifnull(expr(job.control_total)).alias("control_total")
        summaries.append(
            result.agg(
                lit(name).alias("job_name"),
                count("*").alias("row_count"),
                control_total,
            )
        )
    return publish_table(output / "run_summary", union_by_name(summaries))


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_by: str = "month",
) -> DataFrame:
    """Merge the three feeds into the warehouse tables, then refresh the report and the feature table.

    Maintains `transactions`, `users`, `agreements`, `category_report` and `trailing_count` in `warehouse`. The first
    run loads them from the input tables; later runs need only the feeds. Invalid messages are quarantined in
    `warehouse/set_aside/refresh=<number>/<feed>`. Writes `warehouse_changes` with each table's row count before and
    after the refresh and the number of rows added and removed, ignoring surrogate keys.
    """
    output = resolve_output_folder(spark, output_dir)
    validators = {
        "transaction_feed": has_transaction_id,
        "user_feed": is_usable_status,
        "agreement_feed": is_placeable,
    }
    feeds = {name: read_table(spark, data_dir, name) for name in validators}
    warehouse = Warehouse(output / "warehouse", stored_by)
    if warehouse.latest() is None:
        source_names = ("bank_transactions", "bank_users", "dim_dep_agreement")
        source_tables = [read_table(spark, data_dir, name) for name in source_names]
        with default_settings(spark, _get_spark_settings(source_tables)):
            warehouse.load(*source_tables)
    before = warehouse.latest()
    with default_settings(
        spark,
        _get_spark_settings(
            [*map(before.read, ("transactions", "agreements")), *feeds.values()]
        ),
    ):
        after = warehouse.apply(**feeds)
        quarantine_dir = output / f"warehouse/set_aside/refresh={after.number}"
        for name, feed in feeds.items():
            publish_table(quarantine_dir / name, feed.filter(~validators[name]()))
        with releasing_scratch():
            counts = union_by_name(
                _summarize_table_changes(name, before, after) for name in SCHEMAS
            )
            # Publish before committing: a restart after the commit would find no changes to report.
            changes = publish_table(output / "warehouse_changes", counts)
    after.commit()
    return changes


def _get_spark_settings(tables: Sequence[DataFrame]) -> dict[str, str]:
    """Return Spark settings to sort and group `tables` without spilling, with a codec that compresses random ids."""
    row_count = union_by_name(table.select(lit(1)) for table in tables).count()
    num_partitions = max(
        get_shuffle_partitions(tables[0].sparkSession), get_task_count(row_count)
    )
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.files.maxPartitionBytes": "64m",
        "spark.sql.parquet.compression.codec": "zstd",
    }


def _summarize_table_changes(name: str, before: Snapshot, after: Snapshot) -> DataFrame:
    # Files the refresh did not rewrite are unchanged, so count their rows without diffing them.
    unchanged_df, old_df, new_df = (
        df.drop("sk") for df in after.split_from(before, name)
    )
    counts = count_changes(old_df, new_df, "date" if "date" in old_df.columns else None)
    unchanged_count = unchanged_df.count()
    counts = counts.withColumns(
        {
            column: col(column) + unchanged_count
            for column in ("rows_before", "rows_after")
        }
    )
    return counts.select(lit(name).alias("table_name"), "*")
