"""Feature tables of each user's activity in the lookback window before a transaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallyvault.functions.aggregates import sum_columns
from tallyvault.functions.calendar import DAYS_PER_WEEK
from tallyvault.operators import trailing, user_days
from tallyvault.operators.report import get_active_user_ids
from tallyvault.operators.skew import apply_per_key
from tallyvault.plans.acceptance import publish_check_result
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import create_table_if_absent, publish_table, read_table


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_transactions")


def trailing_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """For each transaction, count its user's transactions in the preceding `days` days.

    Creates the table `trailing_count`, ordered by user and date, if it does not exist.
    """
    return create_table_if_absent(
        resolve_output_folder(spark, output_dir) / "trailing_count",
        lambda: trailing.trailing_count(_transactions(spark, data_dir), days),
    )


def trailing_count_by_range_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DAYS_PER_WEEK,
    enforce: bool = False,
) -> DataFrame:
    """Reconcile the stored feature table with counts recomputed by a range join, and summarize the result per date.

    Reads the table `trailing_count`, creating it first if needed. Writes mismatched, missing, duplicate and unexpected
    rows to `feature_check`, with an overall pass/fail result. With `enforce`, any such row fails the job.
    """
    output = resolve_output_folder(spark, output_dir)
    expected_df = trailing.trailing_count_by_range_join(
        _transactions(spark, data_dir), days
    )
    comparison_df = trailing.compare_totals(
        expected_df, trailing_count(spark, data_dir, str(output), days)
    )
    # Compute both outputs in one pass: matching rows aggregate to one row per date, while mismatches stay separate.
    mismatch = when(~col("is_equal"), struct(*comparison_df.columns)).alias(
        "difference"
    )
    counts_df = comparison_df.groupBy("date", mismatch).agg(
        count("*").alias("rows"), *sum_columns("total")
    )
    counts_df = ScratchSpace(spark).store(counts_df)
    is_mismatch = col("difference").isNotNull()
    publish_check_result(
        output / "feature_check",
        counts_df.filter(is_mismatch).select("difference.*"),
        col("is_equal"),
        enforce,
    )
    return counts_df.groupBy("date").agg(
        F.sum("rows").alias("row_count"),
        F.sum("total").alias("sum_total"),
        count_if(is_mismatch).alias("differing_rows"),
    )


def trailing_distinct_count(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """For each transaction, count its user's distinct ids over the whole lookback window. Null-keyed rows are kept."""
    return trailing.trailing_distinct_count(_transactions(spark, data_dir), days)


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct transactions per user and day, the daily aggregate underlying the trailing count."""
    keys_df = _transactions(spark, data_dir).select(*user_days.FEATURE_KEY)
    return apply_per_key(
        keys_df, "user_id", user_days.daily_counts, spread_by=["transaction_id"]
    )


def trailing_window_days(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Explain each feature value by listing the prior days that contribute to it."""
    return trailing.join_lookback_days(_transactions(spark, data_dir), days)


def trailing_count_series(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the trailing count as a daily time series per user, including days without transactions."""
    return trailing.daily_series(_transactions(spark, data_dir), days)


def trailing_count_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 7, 1),
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return a point-in-time snapshot of each active user's transaction count in the `days` days before `as_of`."""
    users = get_active_user_ids(read_table(spark, data_dir, "bank_users"))
    return trailing.build_snapshot(
        _transactions(spark, data_dir), users, lit(as_of), days
    )


def trailing_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count_days: Sequence[int] = (1, DAYS_PER_WEEK, 30),
) -> DataFrame:
    """Build a wide feature table: counts over several windows, plus seven-day amount, blocked rows and categories.

    Writes the table `trailing_features`.
    """
    features = trailing.wide_features(_transactions(spark, data_dir), count_days)
    return publish_table(
        resolve_output_folder(spark, output_dir) / "trailing_features", features
    )


def trailing_count_disagreements(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find the user-days where reused transaction ids make the sum of daily counts differ from the distinct count."""
    return trailing.find_total_mismatches(_transactions(spark, data_dir), days)


def activity_spells(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Sessionize each user's transaction days into activity periods, split at gaps of more than `days` days."""
    return trailing.activity_spells(_transactions(spark, data_dir), days)
