"""Jobs that build the category report and its drill-down views from the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, octet_length

from tallyvault.functions.calendar import DAYS_PER_WEEK, month_start
from tallyvault.incremental.users import UserIdDictionary
from tallyvault.operators import feeds, partials, report
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, REPORT_SCHEMA
from tallyvault.sources.csv_input import read_numbered_lines
from tallyvault.sources.csv_output import publish_csv, publish_csv_file
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import publish_table, read_report_inputs, read_table
from tallyvault.sources.text_lines import TextFiles
from tallyvault.sources.versioned import VersionedTable


def read_report(target: Location) -> DataFrame:
    return target.spark.read.csv(str(target), schema=REPORT_SCHEMA, header=True)


def publish_report(
    target: Location, report_df: DataFrame, smallest_first: bool = False
) -> DataFrame:
    """Write a report (one row per category) as a single sorted CSV file and read it back."""
    sort_order = report.get_report_sort_order(smallest_first)
    publish_csv(target, report_df.repartition(1).sortWithinPartitions(*sort_order))
    return read_report(target).coalesce(1).sortWithinPartitions(*sort_order)


def category_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smallest_first: bool = False,
) -> DataFrame:
    """Compute the total amount and distinct users per category for unblocked transactions of active users.

    Writes the CSV report `category_report`, sorted by total amount descending unless `smallest_first` is set.
    """
    report_df = report.category_report(*read_report_inputs(spark, data_dir))
    target = resolve_output_folder(spark, output_dir) / "category_report"
    return report.with_amount_rank(publish_report(target, report_df, smallest_first))


def publish_result_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    result_file: str = "result.csv",
) -> DataFrame:
    """Atomically write the report to a single CSV file that downstream consumers can open by name.

    `result_file` is absolute or relative to the output folder. A rerun replaces the file; a failed run leaves it
    intact. Returns the lines read back from the file with their byte offsets.
    """
    target = resolve_output_folder(spark, output_dir).resolve(result_file)
    publish_csv_file(
        target,
        report.category_report(*read_report_inputs(spark, data_dir)),
        report.get_report_sort_order(),
    )
    line_bytes = octet_length("line_text") + 1
    byte_offset = (
        F.sum(line_bytes).over(Window.partitionBy("file_name").orderBy("line_no"))
        - line_bytes
    )
    lines = read_numbered_lines(TextFiles.at(target), ScratchSpace(spark))
    return lines.select("line_no", "line_text", byte_offset.alias("byte_offset"))


def category_report_inner_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the report with a plain inner join, so duplicate active user rows fan out and inflate the amounts.

    Writes the `expected_report` table.
    """
    ranked_df = report.with_amount_rank(
        report.inner_join_report(*read_report_inputs(spark, data_dir))
    )
    return publish_table(
        resolve_output_folder(spark, output_dir) / "expected_report", ranked_df
    )


def reportable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unblocked transactions of active users, with only the columns the report needs."""
    reportable_df = report.filter_reportable_transactions(
        *read_report_inputs(spark, data_dir)
    )
    return reportable_df.select("transaction_id", "user_id", AMOUNT_COL, CATEGORY_COL)


def merge_partial_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Build the report from stored partial aggregates to avoid rescanning old transactions.

    Maintains the `partial_reports` table, with one batch per month and one for null dates, and the `user_numbers`
    dictionary that its bitmaps reference. Writes `merged_report`. With `since`, a subsequent run reuses the batches of
    earlier months and recomputes only the rest.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    partials_table = VersionedTable(
        output_folder / "partial_reports", partials.PARTIAL_REPORT_SCHEMA, "batch"
    )
    transactions, users = read_report_inputs(spark, data_dir)
    stale_batches = partials_table.partitions
    if since is not None and partials_table.exists:
        start_date = since.replace(day=1)
        transactions = transactions.filter(isnull("date") | (col("date") >= start_date))
        stale_batches = {
            batch
            for batch in stale_batches
            if batch == partials.NULL_BATCH or batch >= str(start_date)
        }
    encoded_users = UserIdDictionary(output_folder / "user_numbers").of(
        report.get_active_user_ids(users)
    )
    partials_table.replace_partitions(
        partials.build_partial_reports(
            transactions, encoded_users, batch=month_start("date")
        ),
        stale_batches,
    )
    return publish_table(
        output_folder / "merged_report",
        partials.report_from_partials(partials_table.read()),
    )


def category_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report by month and category, with subtotals, a grand total and distinct users at each grain."""
    return report.build_monthly_report(*read_report_inputs(spark, data_dir))


def top_users_by_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top active users by total amount in each category."""
    return report.rank_top_users(
        *read_report_inputs(spark, data_dir), top, ScratchSpace(spark)
    )


def category_report_trailing_week(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute each category's amount and distinct users per day over a rolling window of the preceding days."""
    return report.build_rolling_report(*read_report_inputs(spark, data_dir), days)


def category_report_by_velocity(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute each category's amount and distinct users, grouped by the user's trailing transaction count."""
    return report.build_velocity_report(*read_report_inputs(spark, data_dir), days)


def category_report_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report from the transaction feed, using each user's status as of the transaction date."""
    return report.build_point_in_time_report(
        feeds.get_latest_transactions(read_table(spark, data_dir, "transaction_feed")),
        feeds.get_status_changes(read_table(spark, data_dir, "user_feed")),
        read_table(spark, data_dir, "bank_users"),
    )
