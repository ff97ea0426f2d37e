"""Operators for feeds whose messages may be duplicated, late or out of order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    datediff,
    when,
)

from tallyvault.operators.winners import get_max_row_per_key

# Sort columns that order messages from earliest to latest.
MESSAGE_ORDER = ["received_at", "feed_id"]

# A user's status is determined by its effective date, not by the message's arrival time.
STATUS_ORDER = ["changed_on", *MESSAGE_ORDER]


def has_transaction_id() -> Column:
    return col("transaction_id").isNotNull()


def is_usable_status() -> Column:
    """Return whether a status message has a non-null user, status and change date."""
    return (
        col("user_id").isNotNull()
        & col("is_active").isNotNull()
        & col("changed_on").isNotNull()
    )


def delay_days() -> Column:
    """Return the calendar days from transaction date to receipt. `received_at` has no time zone, so none is applied."""
    return datediff(col("received_at").cast("date"), "date")


def get_latest_transactions(feed: DataFrame) -> DataFrame:
    """Return the latest message for each transaction ID."""
    return get_max_row_per_key(
        feed.filter(has_transaction_id()), ["transaction_id"], MESSAGE_ORDER
    )


def get_status_changes(feed: DataFrame) -> DataFrame:
    """Return the latest usable message for each user and `changed_on` date."""
    return get_max_row_per_key(
        feed.filter(is_usable_status()), ["user_id", "changed_on"], MESSAGE_ORDER
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Return delivery and message counts per delay in days, with the cumulative share of messages received.

    The unpartitioned window runs over one row per delay, so its size is bounded by the date range.
    """
    delay_counts = feed.groupBy(delay_days().alias("delay_days")).agg(
        count("*").alias("delivery_count"),
        count_distinct("feed_id").alias("message_count"),
    )
    message_sum = F.sum(when(col("delay_days").isNotNull(), col("message_count")))
    window = Window.orderBy(asc_nulls_first("delay_days"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delay_counts.withColumn(
        "cumulative_share", message_sum.over(window) / message_sum.over(full_window)
    )
