"""Data quality jobs for the CSV files, the stored tables and the transaction feed."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit

from tallyvault.errors import DataQualityError, JobError
from tallyvault.formats import CSV_FORMATS, TRANSACTIONS_CSV, USERS_CSV, CsvFormat
from tallyvault.operators import feeds, line_audits, report, table_audits, validation
from tallyvault.operators.joins import union_by_name
from tallyvault.plans.acceptance import publish_check_result
from tallyvault.schemas import AMOUNT_COL, TRANSACTION_COLUMNS
from tallyvault.sources import footers
from tallyvault.sources.csv_input import (
    find_files,
    read_decoded,
    read_classified_lines,
    scan_lines,
)
from tallyvault.sources.listing import is_from_files
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import (
    get_declared_table,
    publish_table,
    read_report_inputs,
    read_table,
)

log = logging.getLogger(__name__)

TRANSACTION_TABLES = ("bank_transactions", "transaction_feed")


def _decode_both_formats(
    data_dir: str, scratch: ScratchSpace, skip_header: bool, paths: Sequence[str | None]
) -> DataFrame:
    return union_by_name(
        read_decoded(data_dir, csv, [], scratch, skip_header, path)
        for csv, path in zip(CSV_FORMATS, paths)
    )


def _list_source_files(
    spark: SparkSession, data_dir: str, paths: Sequence[str | None]
) -> list[DataFrame]:
    """Return one row per file for each CSV format, so that empty files are also reported."""
    files_by_source = {
        csv.name: find_files(spark, data_dir, csv, path)
        for csv, path in zip(CSV_FORMATS, paths)
    }
    return [
        files.paths().withColumn("source_name", lit(name))
        for name, files in files_by_source.items()
        if files
    ]


def _audit_lines(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, CsvFormat], DataFrame],
) -> DataFrame:
    return union_by_name(
        audit(scan_lines(spark, data_dir, csv), csv).select(
            lit(csv.name).alias("source_name"), "*"
        )
        for csv in CSV_FORMATS
    )


def reject_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    users_file: str | None = None,
    transactions_file: str | None = None,
) -> DataFrame:
    """List every CSV line that the report job rejects, with the first check it fails.

    Writes the `rejected_lines` table.
    """
    with ScratchSpace(spark) as scratch:
        decoded = _decode_both_formats(
            data_dir, scratch, skip_header, [users_file, transactions_file]
        )
        return publish_table(
            resolve_output_folder(spark, output_dir) / "rejected_lines",
            validation.rejected_lines(decoded),
        )


def validation_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    enforce: bool = False,
    users_file: str | None = None,
    transactions_file: str | None = None,
) -> DataFrame:
    """Validate each CSV file for loading, and report the line at which a strict load would fail.

    Writes the `file_verdicts` table. If `enforce` is set, a rejected file fails the job.
    """
    paths = [users_file, transactions_file]
    with ScratchSpace(spark) as scratch:
        decoded = _decode_both_formats(data_dir, scratch, skip_header, paths)
        verdicts = validation.summarize_file_verdicts(
            union_by_name([decoded, *_list_source_files(spark, data_dir, paths)])
        )
        verdicts = publish_table(
            resolve_output_folder(spark, output_dir) / "file_verdicts", verdicts
        )
        if enforce:
            validation.raise_on_rejected_lines(decoded)
    return verdicts


def explain_invalid_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_header: bool = True,
    enforce: bool = False,
    users_file: str | None = None,
    transactions_file: str | None = None,
) -> DataFrame:
    """Report the cause and value of every CSV field that fails to parse, so that a file can be fixed in one pass.

    Checks all fields of all complete lines, including blocked and inactive records. Writes the `invalid_fields` table.
    If `enforce` is set, any field that would cause its line to be rejected on load fails the job.
    """
    with ScratchSpace(spark) as scratch:
        checked_lines = union_by_name(
            read_classified_lines(
                data_dir,
                csv,
                partial(validation.with_faults, csv=csv),
                scratch,
                skip_header,
                path,
            )
            for csv, path in zip(CSV_FORMATS, [users_file, transactions_file])
        )
        invalid_fields = publish_table(
            resolve_output_folder(spark, output_dir) / "invalid_fields",
            validation.find_invalid_fields(checked_lines),
        )
    if enforce and (
        first_error := invalid_fields.filter("rejects_line")
        .orderBy(*validation.FILE_KEY, "line_no")
        .first()
    ):
        location = f"{first_error.file_name}, line {first_error.line_no}"
        raise DataQualityError(
            f"{location}: bad {first_error.field_name} {first_error.field_value!r} ({first_error.cause})"
        )
    return invalid_fields


def csv_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file's structure: its header, blank lines, and lines with too few or too many fields."""
    return _audit_lines(spark, data_dir, line_audits.layout)


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of the active and blocked flags, since unrecognised ones silently parse as false."""
    return _audit_lines(spark, data_dir, line_audits.flag_spellings)


def field_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the quality of each id, numeric and date field, including on lines that the load never validates."""
    return _audit_lines(spark, data_dir, line_audits.field_quality)


def reconcile_files_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CSV files with the table to find missing, extra or changed transactions and duplicate count mismatches."""
    scratch = ScratchSpace(spark)
    lines = read_decoded(
        data_dir, TRANSACTIONS_CSV, TRANSACTION_COLUMNS, scratch, load_all=True
    )
    file_transactions = scratch.store(
        validation.filter_loaded_lines(lines).select(*TRANSACTION_COLUMNS)
    )
    return table_audits.reconcile_with_table(
        file_transactions, read_table(spark, data_dir, "bank_transactions")
    )


def reconcile_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run an acceptance check that compares the CSV-based report with a plain SQL join of the stored tables.

    Stored transactions are filtered to the dates covered by the CSV-based report. Writes the
    `report_check` table and an overall verdict. If `enforce` is set, a failed check fails the job.
    """
    transactions, users = read_report_inputs(spark, data_dir)
    columns = [*report.REPORT_INPUT_COLUMNS, "date"]
    with ScratchSpace(spark) as scratch:
        file_transactions = validation.filter_loaded_lines(
            read_decoded(data_dir, TRANSACTIONS_CSV, columns, scratch)
        )
        file_users = validation.filter_loaded_lines(
            read_decoded(data_dir, USERS_CSV, columns, scratch)
        )
        daily_sums = scratch.store(
            report.filter_sums_by_active_users(
                report.aggregate_user_sums(file_transactions, "date"), file_users
            )
        )
        actual = report.aggregate_category_totals(
            report.rollup_to_category_user(daily_sums)
        )
        expected = report.inner_join_report(
            table_audits.filter_to_loaded_dates(transactions, daily_sums), users
        )
        target = resolve_output_folder(spark, output_dir) / "report_check"
        return publish_check_result(
            target,
            report.compare_reports(actual, expected),
            col("verdict") == "equal",
            enforce,
        )


def table_schema_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "bank_transactions",
    enforce: bool = False,
) -> DataFrame:
    """Validate every file of a transaction table against its declared schema, and report the result per date.

    Writes `files_with_wrong_schema` (path, column and verdict per file) and `schema_verdicts` (row count per date, plus
    the unblocked amount if all of that date's files pass). Rows count as undated if their date is unreadable or their
    file is outside the scanned paths. If `enforce` is set, a rejected file fails the job and nothing is written.
    """
    if table not in TRANSACTION_TABLES:
        raise JobError(f"choose a table from {', '.join(TRANSACTION_TABLES)}")
    output = resolve_output_folder(spark, output_dir)
    source_table = get_declared_table(spark, data_dir, table)
    with ScratchSpace(spark) as scratch:
        file_verdicts = source_table.verdicts(scratch)
        if enforce:
            footers.raise_on_rejected_files(file_verdicts)
        rejected_files = publish_table(
            output / "files_with_wrong_schema", footers.refused_files(file_verdicts)
        )
        if rejected_count := rejected_files.count():
            log.warning(
                "%d files were refused; see %s",
                rejected_count,
                output / "files_with_wrong_schema",
            )
        has_readable_dates = ~array_contains("unusable_columns", "date")
        valid_rows = (
            source_table.read_unchecked()
            .filter(~is_from_files(rejected_files))
            .select("date", "is_blocked", AMOUNT_COL)
        )
        file_date_counts = (
            source_table.read_unchecked()
            .filter(is_from_files(rejected_files.filter(has_readable_dates)))
            .groupBy("file_path", "date")
            .count()
        )
        rejected_by_date = file_date_counts.join(
            rejected_files, "file_path"
        ).withColumn("row_count", col("count"))
        date_verdicts = table_audits.summarize_verdicts_by_date(
            valid_rows,
            union_by_name(
                [rejected_by_date, rejected_files.filter(~has_readable_dates)]
            ),
        )
        return publish_table(
            output / "schema_verdicts", date_verdicts.fillna(footers.PASSED, "verdict")
        )


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all stored transactions by whether the report includes them and, if not, the exclusion reason."""
    return table_audits.summarize_report_exclusions(
        *read_report_inputs(spark, data_dir)
    )


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who have transactions but are missing from the user table, and so are excluded from the report."""
    return table_audits.find_unknown_users(*read_report_inputs(spark, data_dir))


def repeated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate users and the amount each would overcount through join fan-out."""
    return table_audits.find_duplicate_users(*read_report_inputs(spark, data_dir))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, distinguishing duplicate records from ids reused across dates or users."""
    return table_audits.find_duplicate_transaction_ids(
        read_table(spark, data_dir, "bank_transactions")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction arrival delays, to size the lookback window for report and feature refreshes."""
    return feeds.compute_arrival_delays(read_table(spark, data_dir, "transaction_feed"))
