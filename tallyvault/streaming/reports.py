"""Streaming jobs that maintain the transaction category report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyvault.functions.aggregates import sum_columns
from tallyvault.incremental.report import IncrementalReport
from tallyvault.incremental.transactions import ChangeLog
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.report import (
    CATEGORY_USER_KEY,
    filter_sums_by_active_users,
    filter_unblocked,
)
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, REPORT_SCHEMA
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import read_table
from tallyvault.sources.versioned import VersionedTable
from tallyvault.streaming.runner import FILES_PER_BATCH, LandingZone, deduplicate_stream


def stream_category_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the category report, with exact distinct user counts, as transactions arrive.

    Publishes the report to `live_report/report` after each batch. Streaming state identifies users who are new to a
    category, so earlier batches are never reread.
    """
    folder = resolve_output_folder(spark, output_dir) / "live_report"
    users_df = read_table(spark, data_dir, "bank_users")
    report_table = VersionedTable(folder / "report", REPORT_SCHEMA)
    agg_exprs = sum_columns("sum_amount", "num_users")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            # Materialize first: the whole batch must be evaluated to commit its state, even if no user is active.
            deltas_df = filter_sums_by_active_users(
                scratch.store(batch_df.groupBy(*CATEGORY_USER_KEY).agg(*agg_exprs)),
                users_df,
            ).drop("user_id")
            report_table.replace(
                deltas_df.unionByName(report_table.read())
                .groupBy(CATEGORY_COL)
                .agg(*agg_exprs),
                batch_id,
            )

    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    unblocked_df = filter_unblocked(landing_zone.watch("bank_transactions"))
    amounts_df = unblocked_df.select(
        *CATEGORY_USER_KEY, col(AMOUNT_COL).alias("sum_amount")
    )
    new_category_users_df = deduplicate_stream(
        unblocked_df.select(*CATEGORY_USER_KEY)
    ).withColumn("num_users", lit(1))
    landing_zone.run_batches(
        union_by_name([amounts_df, new_category_users_df]),
        process_batch,
        folder / "checkpoint",
        interval,
    )
    return report_table.read()


def stream_corrected_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the report from a change feed in which later messages block, reprice or reassign earlier transactions.

    Publishes the report to `corrected_report/report` after each batch. The table
    `corrected_report/transactions/current` holds the latest state of each transaction.
    """
    folder = resolve_output_folder(spark, output_dir) / "corrected_report"
    change_log = ChangeLog(folder / "transactions")
    report = IncrementalReport(folder, read_table(spark, data_dir, "bank_users"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            change_log.record(batch_df, batch_id, scratch)
        report.follow(change_log)

    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    feed_df = landing_zone.watch("transaction_feed")
    landing_zone.run_batches(feed_df, process_batch, folder / "checkpoint", interval)
    return report.read()
