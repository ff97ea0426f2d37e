"""Partial aggregates of the category report, with an associative and commutative merge.

Distinct counts are not additive across batches, so each partial stores its set of users as bitmaps: one bit per dense
user number, in buckets of 32,768 numbers. Merging is a bitwise OR, and counts stay exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    count,
    lit,
)
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

from tallyvault.functions.aggregates import sum_columns
from tallyvault.operators.report import aggregate_user_sums
from tallyvault.schemas import CATEGORY_COL, build_schema

NULL_BATCH = "rest"

PARTIAL_REPORT_SCHEMA = build_schema(
    transaction_category_id=IntegerType(),
    user_block=LongType(),
    users=BinaryType(),
    sum_amount=LongType(),
    batch=StringType(),
)
_GROUP_KEY = [CATEGORY_COL, "user_block", "batch"]


def build_partial_reports(
    transactions: DataFrame, active_users: DataFrame, batch: Column
) -> DataFrame:
    """Build one partial report per value of `batch`, labelled with that value as a string, or `NULL_BATCH` if null.

    `active_users` maps `user_id` to `user_no`. Partials can only be merged if they use the same mapping.
    """
    batch_label = coalesce(col("batch").cast("string"), lit(NULL_BATCH))
    return (
        aggregate_user_sums(transactions, batch.alias("batch"))
        .join(active_users, "user_id")
        .withColumns(
            {"batch": batch_label, "user_block": bitmap_bucket_number("user_no")}
        )
        # A bitmap takes 4 kB even when sparse, so repartition first to avoid building a partial bitmap in every task.
        .repartition(*_GROUP_KEY)
        .groupBy(*_GROUP_KEY)
        .agg(
            bitmap_construct_agg(bitmap_bit_position("user_no")).alias("users"),
            *sum_columns("sum_amount")
        )
        .select(*PARTIAL_REPORT_SCHEMA.names)
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial reports into one with the same columns, which can be merged again.

    For each category, the result has one row per user bucket with its bitmap and sum, and one row per input batch.
    """
    grouped_buckets = partials.filter(col("user_block").isNotNull()).groupBy(
        CATEGORY_COL, "user_block"
    )
    batches = (
        partials.filter(col("batch").isNotNull())
        .select(CATEGORY_COL, "batch")
        .distinct()
    )
    merged = grouped_buckets.agg(
        bitmap_or_agg("users").alias("users"), *sum_columns("sum_amount")
    )
    return merged.unionByName(batches, allowMissingColumns=True)


def report_from_partials(partials: DataFrame) -> DataFrame:
    """Build the report from any mix of merged and unmerged partials, including the batch count per category."""
    count_aggs = [
        F.sum(bitmap_count("users")).alias("num_users"),
        count("batch").alias("batch_count"),
    ]
    return (
        merge_partials(partials)
        .groupBy(CATEGORY_COL)
        .agg(*sum_columns("sum_amount"), *count_aggs)
    )
