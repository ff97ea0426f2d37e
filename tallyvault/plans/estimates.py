"""Approximate jobs that accept a bounded error in exchange for fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyvault.functions.calendar import DAYS_PER_WEEK
from tallyvault.operators import bloom, sketches
from tallyvault.operators.report import (
    get_active_user_ids,
    filter_reportable_transactions,
    filter_sums_by_active_users,
    filter_unblocked,
    aggregate_user_sums,
)
from tallyvault.operators.user_days import filter_with_user_and_date
from tallyvault.sources.scratch import resolve_output_folder
from tallyvault.sources.tables import publish_table, read_report_inputs, read_table


def approx_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with exact sums and approximate distinct user counts, for when user cardinality is too high."""
    transactions, users = read_report_inputs(spark, data_dir)
    return sketches.build_approx_report(
        filter_sums_by_active_users(aggregate_user_sums(transactions), users),
        "sum_amount",
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per category, to show the distribution behind the report's sums."""
    return sketches.estimate_amount_quantiles(
        filter_reportable_transactions(*read_report_inputs(spark, data_dir)), percents
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: users who account for a large share of all transactions and skew reports and features."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "bank_transactions"), share
    )


def approx_trailing_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lengths: Sequence[int] = (DAYS_PER_WEEK, 30),
) -> DataFrame:
    """Estimate weekly and monthly distinct transacting users for each day, using only daily sketches.

    Writes the sketches to `daily_user_sketches` and the estimates to `trailing_users`.
    """
    output = resolve_output_folder(spark, output_dir)
    daily_sketches = sketches.build_daily_user_sketches(
        filter_with_user_and_date(read_table(spark, data_dir, "bank_transactions"))
    )
    stored_sketches = publish_table(output / "daily_user_sketches", daily_sketches)
    return publish_table(
        output / "trailing_users",
        sketches.estimate_trailing_users(stored_sketches, lengths),
    )


def approx_active_user_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pre-filter unblocked transactions with a Bloom filter of active users, and count the rows per matching user.

    Writes `passing_users` and the filter `active_user_filter`, which `bloom.apply_bloom_filter` can use on other tables.
    """
    output = resolve_output_folder(spark, output_dir)
    transactions, users = read_report_inputs(spark, data_dir)
    bloom_filter = bloom.write_bloom_filter(
        output / "active_user_filter", get_active_user_ids(users), "user_id"
    )
    candidates = filter_unblocked(transactions).filter(col("user_id").isNotNull())
    row_counts = candidates.groupBy("user_id").agg(count("*").alias("row_count"))
    return publish_table(
        output / "passing_users",
        bloom.apply_bloom_filter(row_counts, "user_id", bloom_filter),
    )
