"""Data quality audits of the stored tables for issues that silently affect the report: dropped rows and duplicate keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.operators.differences import diff_row_counts
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.report import (
    CATEGORY_USER_KEY,
    filter_unblocked,
    resolve_user_status,
)
from tallyvault.operators.skew import HotKeys
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, TRANSACTION_COLUMNS


def summarize_report_exclusions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate rows, amount and users by category and `outcome`: "counted", or the first matching exclusion reason."""
    user_sums = transactions.groupBy(*CATEGORY_USER_KEY, "is_blocked").agg(
        count("*").alias("row_count"), F.sum(AMOUNT_COL).alias("sum_amount")
    )
    outcome = (
        when(col("is_blocked"), "blocked")
        .when(isnull("is_blocked"), "flag_null")
        .when(isnull("user_id"), "user_null")
        .when(isnull("is_listed"), "user_unknown")
        .when(col("is_active"), "counted")
        .otherwise("user_inactive")
    )
    return (
        user_sums.join(
            resolve_user_status(users).withColumn("is_listed", lit(True)),
            "user_id",
            "left",
        )
        .groupBy(CATEGORY_COL, outcome.alias("outcome"))
        .agg(
            *sum_columns("row_count", "sum_amount"), count("user_id").alias("num_users")
        )
    )


def find_unknown_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Find users with transactions but no row in `users`, and summarize their activity missing from the report."""
    return (
        transactions.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            zeroifnull(F.sum(when(~col("is_blocked"), col(AMOUNT_COL)))).alias(
                "unblocked_amount"
            ),
        )
        .join(users.select("user_id").distinct(), "user_id", "left_anti")
    )


def find_duplicate_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Find duplicate users and the amount by which inner join fan-out would overstate their totals."""
    duplicates = (
        users.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count_if("is_active").alias("active_rows"),
            count_if(~col("is_active")).alias("inactive_rows"),
            count_if(isnull("is_active")).alias("null_rows"),
        )
        .filter(col("active_rows") + col("inactive_rows") + col("null_rows") > 1)
    )
    amounts = (
        filter_unblocked(transactions)
        .groupBy("user_id")
        .agg(F.sum(AMOUNT_COL).alias("amount"))
    )
    extra_rows = greatest(col("active_rows") - 1, lit(0))
    return duplicates.join(amounts, "user_id", "left").select(
        *duplicates.columns,
        ((col("active_rows") > 0) & (col("inactive_rows") > 0)).alias("conflicting"),
        (extra_rows * zeroifnull("amount")).alias("excess_amount"),
    )


def find_duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Find duplicate transaction ids, with a `repeat_kind` that distinguishes exact duplicates from id reuse."""
    repeat_kind = (
        when(col("variant_count") == 1, "copy")
        .when(col("user_count") > 1, "several_users")
        .when(col("date_count") > 1, "several_days")
        .otherwise("changed_values")
    )
    rows_with_id = transactions.filter(col("transaction_id").isNotNull())
    hot_keys = HotKeys(rows_with_id, "transaction_id")
    # Most ids are unique and are filtered out after one shuffle. Hot ids are known duplicates and bypass the window.
    count_per_id = count("*").over(Window.partitionBy("transaction_id"))
    duplicates = (
        hot_keys.other_rows(rows_with_id)
        .withColumn("rows", count_per_id)
        .filter(col("rows") > 1)
        .drop("rows")
    )
    return (
        duplicates.unionByName(hot_keys.hot_rows(rows_with_id))
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(count("*").alias("row_count"))
        .groupBy("transaction_id")
        .agg(
            *sum_columns("row_count"),
            count("*").alias("variant_count"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("date").alias("date_count"),
        )
        .filter(col("row_count") > 1)
        .withColumn("repeat_kind", repeat_kind)
    )


def summarize_verdicts_by_date(
    valid_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return each date's total row count, and either its `unblocked_amount` or the reason rows were rejected.

    `valid_df` holds transactions. `rejected_df` has a `row_count` per `date`, `verdict` and `column_name`. If a date
    has several verdicts, the alphabetically first is reported.
    """
    first_error = F.min(
        when(col("verdict").isNotNull(), struct("verdict", "column_name"))
    )
    unblocked_amount = zeroifnull(F.sum(when(~col("is_blocked"), col(AMOUNT_COL))))
    return (
        union_by_name([valid_df.withColumn("row_count", lit(1)), rejected_df])
        .groupBy("date")
        .agg(
            first_error["verdict"].alias("verdict"),
            first_error["column_name"].alias("column_name"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
            when(first_error.isNull(), unblocked_amount).alias("unblocked_amount"),
        )
    )


def filter_to_loaded_dates(transactions: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Filter `transactions` to the dates present in `loaded_df`, the rows loaded from CSV files."""
    # The file format uses four-digit years, which limits the broadcast to 3.7 million dates.
    return transactions.join(
        broadcast(loaded_df.select("date").distinct()), "date", "left_semi"
    )


def reconcile_with_table(loaded_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find transactions whose row counts differ between the files and the table, on the dates the files cover."""
    stored_in_scope = filter_to_loaded_dates(stored_df, loaded_df).select(
        *TRANSACTION_COLUMNS
    )
    return diff_row_counts(
        loaded_df.select(*TRANSACTION_COLUMNS),
        stored_in_scope,
        "file_copies",
        "table_copies",
        "date",
    )
