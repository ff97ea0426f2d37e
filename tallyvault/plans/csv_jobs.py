"""Jobs that read or write CSV files.

`data_dir` is the base directory containing the user and transaction files. `users_file` and `transactions_file`
override the file or directory to read, and may be absolute or relative to `data_dir`. Jobs that skip invalid lines
write them, with file name, line number and reason, to a table under `quarantine`.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from tallyvault.errors import SchemaError
from tallyvault.formats import TRANSACTIONS_CSV, USERS_CSV
from tallyvault.operators import report, trailing, validation
from tallyvault.operators.joins import broadcast_if_small, union_by_name
from tallyvault.operators.report import REPORT_INPUT_COLUMNS
from tallyvault.operators.user_days import FEATURE_KEY
from tallyvault.operators.validation import (
    FILE_KEY,
    filter_loaded_lines,
    with_packed_ids,
    with_unpacked_ids,
)
from tallyvault.plans.acceptance import publish_check_result
from tallyvault.plans.report import publish_report
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, REPORT_SCHEMA
from tallyvault.session import timed
from tallyvault.sources.csv_input import (
    get_files_at_path,
    read_decoded,
    read_numbered_lines,
)
from tallyvault.sources.csv_output import (
    is_safe_unquoted,
    to_numbered_lines,
    print_csv,
    publish_csv,
)
from tallyvault.sources.files import Location
from tallyvault.sources.first_error import read_or_stop
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import create_table_if_absent, publish_table, read_table

log = logging.getLogger(__name__)

_read_for_report = partial(read_decoded, columns=REPORT_INPUT_COLUMNS, pack_ids=True)


def quarantine(output: Location, job_name: str, *decoded: DataFrame) -> None:
    target = output / "quarantine" / job_name
    if rejected_count := publish_table(
        target, union_by_name(map(validation.rejected_lines, decoded))
    ).count():
        log.warning("%d lines were rejected; see %s", rejected_count, target)


def category_report_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    smallest_first: bool = False,
    users_file: str | None = None,
    transactions_file: str | None = None,
) -> DataFrame:
    """Validate raw CSV files and publish the total amount and distinct active users per category.

    Rejected lines are excluded. Writes the CSV report `category_report_from_csv` and prints it.
    """
    output = resolve_output_folder(spark, output_dir)
    with timed("category report"), ScratchSpace(spark) as scratch:
        read_csv = partial(
            _read_for_report, data_dir, scratch=scratch, skip_header=skip_header
        )
        users = read_csv(USERS_CSV, path=users_file)
        transactions = read_csv(TRANSACTIONS_CSV, path=transactions_file)
        quarantine(output, "category_report_from_csv", users, transactions)
        totals = report.category_report(
            filter_loaded_lines(transactions), filter_loaded_lines(users)
        )
        report_df = publish_report(
            output / "category_report_from_csv", totals, smallest_first
        )
    print_csv(report_df)
    return report.with_amount_rank(report_df)


def category_report_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    enforce: bool = False,
    users_file: str | None = None,
    transactions_file: str | None = None,
) -> DataFrame:
    """Build the category report in strict mode, rejecting an entire file if any of its lines is invalid.

    Writes `refused_files` with each rejected file's first invalid line, then the CSV report `category_report_strict`.
    With `enforce`, a rejected file fails the job and no report is written.
    """
    output = resolve_output_folder(spark, output_dir)
    with timed("strict category report"), ScratchSpace(spark) as scratch:
        read_csv = partial(
            _read_for_report,
            data_dir,
            scratch=scratch,
            skip_header=skip_header,
            keep_all=True,
        )
        users = read_csv(USERS_CSV, path=users_file)
        transactions = read_csv(TRANSACTIONS_CSV, path=transactions_file)
        all_lines = union_by_name([users, transactions])
        file_summaries = validation.summarize_file_verdicts(all_lines)
        rejected_files = publish_table(
            output / "refused_files", file_summaries.filter(~col("passed"))
        )
        if enforce:
            validation.raise_on_rejected_lines(all_lines)
        elif rejected_count := rejected_files.count():
            log.warning(
                "%d files were refused; see %s",
                rejected_count,
                output / "refused_files",
            )
        rejected_keys = broadcast_if_small(rejected_files.select(*FILE_KEY))
        valid_dfs = [
            filter_loaded_lines(lines).join(rejected_keys, FILE_KEY, "left_anti")
            for lines in (transactions, users)
        ]
        report_df = publish_report(
            output / "category_report_strict", report.category_report(*valid_dfs)
        )
    return report.with_amount_rank(report_df)


def stop_at_first_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    users_file: str | None = None,
    transactions_file: str | None = None,
) -> DataFrame:
    """Build the category report in fail-fast mode, raising on the first invalid line.

    Users are validated before transactions, each in file name and line order. On failure, the error gives the file,
    line and reason, and nothing is written. Transactions are not read if there are no active users. On success, writes
    the CSV report `checked_report`.
    """
    with timed("checked category report"), ScratchSpace(spark) as scratch:
        read_csv = partial(
            read_or_stop,
            data_dir,
            columns=REPORT_INPUT_COLUMNS,
            scratch=scratch,
            skip_header=skip_header,
        )
        users = scratch.store(with_packed_ids(read_csv(USERS_CSV, path=users_file)))
        if users.isEmpty():
            totals = spark.createDataFrame([], REPORT_SCHEMA)
        else:
            totals = report.category_report(
                with_packed_ids(read_csv(TRANSACTIONS_CSV, path=transactions_file)),
                users,
            )
        return report.with_amount_rank(
            publish_report(
                resolve_output_folder(spark, output_dir) / "checked_report", totals
            )
        )


def check_result_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    enforce: bool = False,
    users_file: str = "users.csv",
    transactions_file: str = "transactions.csv",
    result_file: str = "result.csv",
) -> DataFrame:
    """Verify a report run by building the report from the two input files and comparing its text with `result_file`.

    Writes the line-by-line comparison to `result_check`, with an overall pass/fail result. With `enforce`, any
    mismatched line fails the job.
    """
    output = resolve_output_folder(spark, output_dir)
    expected_files = get_files_at_path(spark, data_dir, result_file)
    if expected_files.paths().select("file_name").distinct().count() > 1:
        raise SchemaError(
            f"{result_file} holds several files, whose lines have no order"
        )
    with ScratchSpace(spark) as scratch:
        read_csv = partial(
            _read_for_report, data_dir, scratch=scratch, skip_header=skip_header
        )
        users = read_csv(USERS_CSV, path=users_file)
        transactions = read_csv(TRANSACTIONS_CSV, path=transactions_file)
        quarantine(output, "check_result_file", users, transactions)
        totals = report.category_report(
            filter_loaded_lines(transactions), filter_loaded_lines(users)
        )
        actual_df = to_numbered_lines(totals, report.get_report_sort_order()).toDF(
            "line_no", "got_line"
        )
        expected_line = regexp_replace("line_text", r"\r\z", "").alias("expected_line")
        joined_df = actual_df.join(
            read_numbered_lines(expected_files, scratch).select(
                "line_no", expected_line
            ),
            "line_no",
            "full",
        )
        comparison_df = joined_df.withColumn(
            "is_equal", col("got_line").eqNullSafe(col("expected_line"))
        )
        return publish_check_result(
            output / "result_check", comparison_df, col("is_equal"), enforce
        )


def load_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    users_file: str | None = None,
) -> DataFrame:
    """Validate the user files and write the distinct active user ids to the table `active_users`."""
    output = resolve_output_folder(spark, output_dir)
    with ScratchSpace(spark) as scratch:
        users = read_decoded(
            data_dir, USERS_CSV, REPORT_INPUT_COLUMNS, scratch, skip_header, users_file
        )
        quarantine(output, "load_active_users", users)
        return publish_table(
            output / "active_users",
            report.get_active_user_ids(filter_loaded_lines(users)),
        )


def load_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    transactions_file: str | None = None,
) -> DataFrame:
    """Validate and load unblocked transactions as typed rows, keeping the source file and line number for lineage.

    Writes the table `unblocked_transactions`.
    """
    output = resolve_output_folder(spark, output_dir)
    columns = [
        "file_name",
        "line_no",
        "transaction_id",
        "date",
        "user_id",
        AMOUNT_COL,
        CATEGORY_COL,
    ]
    with ScratchSpace(spark) as scratch:
        lines = read_decoded(
            data_dir,
            TRANSACTIONS_CSV,
            columns,
            scratch,
            skip_header,
            transactions_file,
            keep_all=True,
        )
        quarantine(output, "load_transactions", lines)
        return publish_table(
            output / "unblocked_transactions",
            filter_loaded_lines(lines).select(*columns),
        )


def trailing_count_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    transactions_file: str | None = None,
) -> DataFrame:
    """Compute each transaction's trailing seven-day count from raw CSV files, including blocked transactions.

    Creates the table `trailing_count_from_csv` if it does not exist.
    """
    output = resolve_output_folder(spark, output_dir)
    with ScratchSpace(spark) as scratch:

        def build_features() -> DataFrame:
            options = {
                "skip_header": skip_header,
                "path": transactions_file,
                "load_all": True,
                "pack_ids": True,
            }
            lines = read_decoded(
                data_dir, TRANSACTIONS_CSV, FEATURE_KEY, scratch, **options
            )
            quarantine(output, "trailing_count_from_csv", lines)
            return with_unpacked_ids(
                trailing.trailing_count(filter_loaded_lines(lines))
            )

        return create_table_if_absent(
            output / "trailing_count_from_csv", build_features
        )


def export_transactions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transactions table in the report job's CSV input format, and return the exported data lines.

    Writes the directory `transactions`. Rows with a comma or line break in an id go to `unexportable_transactions`.
    """
    output = resolve_output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "bank_transactions")
    publish_table(
        output / "unexportable_transactions",
        transactions.filter(~is_safe_unquoted(transactions)),
    )
    target = output / TRANSACTIONS_CSV.name
    publish_csv(target, transactions.filter(is_safe_unquoted(transactions)))
    lines = spark.read.text(str(target), lineSep="\n").toDF("line_text")
    return lines.filter(col("line_text") != TRANSACTIONS_CSV.header)
