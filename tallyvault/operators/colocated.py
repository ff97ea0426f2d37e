"""Report and feature operators for tables bucketed by user, which avoid a shuffle by user.

Each bucket is read by a single task, so a user with a third of all rows would cause a severe straggler. Transactions
of such heavy users are stored separately, in the partition where `is_heavy_user` is true, and are read in splits like
any other table. All rows of a user must have the same flag. If that column is absent, these operators fall back to
the standard implementations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from tallyvault.functions.aggregates import sum_columns
from tallyvault.functions.calendar import DAYS_PER_WEEK
from tallyvault.operators import trailing
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.skew import HotKeys
from tallyvault.operators.user_days import (
    FEATURE_KEY,
    LookbackFeatures,
    filter_with_user_and_date,
    trailing_sum,
)
from tallyvault.schemas import CATEGORY_COL

HEAVY_USER_COLUMN = "is_heavy_user"


def by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition by user. Partitioning and bucketing use the same hash, so each bucket is written as one file."""
    return rows.repartition(buckets, "user_id")


def with_heavy_users_apart(transactions: DataFrame, buckets: int) -> DataFrame:
    """Add `HEAVY_USER_COLUMN` and repartition for writing, spreading each heavy user's rows across many tasks."""
    hot_keys = HotKeys(transactions, "user_id")
    regular_df = by_bucket(hot_keys.other_rows(transactions), buckets).withColumn(
        HEAVY_USER_COLUMN, lit(False)
    )
    if not hot_keys:
        return regular_df
    heavy_df = hot_keys.hot_rows(transactions).repartitionByRange(
        buckets, "user_id", spark_partition_id()
    )
    return regular_df.unionByName(heavy_df.withColumn(HEAVY_USER_COLUMN, lit(True)))


def split_heavy_users(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Wrapping `user_id` in a no-op expression stops Spark from choosing a bucketed scan.
    heavy_df = transactions.filter(HEAVY_USER_COLUMN).withColumn(
        "user_id", concat("user_id", lit(""))
    )
    return transactions.filter(~col(HEAVY_USER_COLUMN)), heavy_df


def build_skew_aware_report(
    report_fn: Callable[[DataFrame, DataFrame], DataFrame],
    transactions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """`report(transactions, users)`. The two kinds of users have none in common, so their reports add up."""
    if HEAVY_USER_COLUMN not in transactions.columns:
        return report_fn(transactions, users)
    partial_reports = union_by_name(
        report_fn(df, users) for df in split_heavy_users(transactions)
    )
    return partial_reports.groupBy(CATEGORY_COL).agg(
        *sum_columns("sum_amount", "num_users")
    )


def trailing_count(transactions: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """The rows of `trailing.trailing_count`, in no particular order."""
    if HEAVY_USER_COLUMN not in transactions.columns:
        return trailing.trailing_count(transactions, days)
    regular_df, heavy_df = split_heavy_users(transactions)
    exprs = {"total": trailing_sum("cnt_daily", days)}
    counts = LookbackFeatures().add(
        filter_with_user_and_date(regular_df).select(*FEATURE_KEY),
        exprs,
        keys_only=True,
    )
    return counts.unionByName(trailing.trailing_count(heavy_df, days))
