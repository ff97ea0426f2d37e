"""Streaming alerts from joining the transaction feed with the user feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, greatest, lit
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from tallyvault.functions.calendar import DAYS_PER_WEEK, explode_range
from tallyvault.operators.feeds import is_usable_status
from tallyvault.operators.report import filter_unblocked
from tallyvault.operators.skew import HotKeys
from tallyvault.operators.user_days import USER_DAY_KEY, filter_with_user_and_date
from tallyvault.schemas import AMOUNT_COL, build_schema
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.versioned import VersionedTable
from tallyvault.streaming.runner import FILES_PER_BATCH, LandingZone, deduplicate_stream

ALERTS = build_schema(
    transaction_feed_id=LongType(),
    user_feed_id=LongType(),
    user_id=StringType(),
    transaction_id=StringType(),
    date=DateType(),
    transaction_amount=IntegerType(),
    changed_on=DateType(),
)

# Shared schema for both feeds. Each message populates only the alert columns that come from its feed.
MESSAGES = build_schema(ALERTS, step=LongType())


def stream_spend_after_deactivation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DAYS_PER_WEEK,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Alert on unblocked transactions made within `days` days after their user was deactivated.

    Messages can arrive out of order and arbitrarily late, so all are retained under `deactivation_alerts` in the
    date-partitioned `spending` and `deactivations` tables. A batch reads only the partitions it can match.
    Each alert is appended to `table` by the batch in which the second of its two messages arrives.
    """
    folder = resolve_output_folder(spark, output_dir) / "deactivation_alerts"
    spending_table = VersionedTable(folder / "spending", MESSAGES, "date", gather=True)
    deactivations_table = VersionedTable(
        folder / "deactivations", MESSAGES, "changed_on", gather=True
    )
    alerts_table = VersionedTable(folder / "table", ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            staged_df = scratch.store(batch_df.withColumn("step", lit(batch_id)))
            is_prior_batch = col("step") < batch_id
            new_spending_df, new_deactivations_df = (
                staged_df.dropna(subset=date_col) for date_col in ("date", "changed_on")
            )
            deactivation_partitions = deactivations_table.partitions_of(
                _expand_date_range(new_spending_df, "date", -days, -1, "changed_on")
            )
            spending_partitions = spending_table.partitions_of(
                _expand_date_range(new_deactivations_df, "changed_on", 1, days, "date")
            )
            matched_df = _join_deactivations(
                spending_table.read(spending_partitions)
                .filter(is_prior_batch)
                .unionByName(new_spending_df),
                deactivations_table.read(deactivation_partitions)
                .filter(is_prior_batch)
                .unionByName(new_deactivations_df),
                days,
            )
            alerts_table.append_and_fold(
                matched_df.filter(greatest("step", "deactivation_step") == batch_id),
                batch_id,
            )
            spending_table.append_and_fold(new_spending_df, batch_id)
            deactivations_table.append_and_fold(new_deactivations_df, batch_id)

    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    spending_df = filter_unblocked(
        filter_with_user_and_date(landing_zone.watch("transaction_feed"))
    ).select(
        col("feed_id").alias("transaction_feed_id"),
        "user_id",
        "transaction_id",
        "date",
        AMOUNT_COL,
    )
    deactivations_df = (
        landing_zone.watch("user_feed")
        .filter(is_usable_status() & ~col("is_active"))
        .select(col("feed_id").alias("user_feed_id"), "user_id", "changed_on")
    )
    messages_df = spending_df.unionByName(deactivations_df, allowMissingColumns=True)
    landing_zone.run_batches(
        deduplicate_stream(messages_df), process_batch, folder / "checkpoint", interval
    )
    return alerts_table.read()


def _expand_date_range(
    messages_df: DataFrame, day: str, first: int, last: int, name: str
) -> DataFrame:
    """Expand each distinct date in column `day` to the dates `first` to `last` days after it, as column `name`."""
    offsets_df = (
        messages_df.select(day)
        .distinct()
        .withColumn("offset", explode_range(first, last))
    )
    return offsets_df.select(date_add(day, "offset").alias(name))


def _join_deactivations(
    spending_df: DataFrame, deactivations_df: DataFrame, days: int
) -> DataFrame:
    """Join each transaction to every deactivation of its user in the preceding `days` days."""
    alert_window_df = (
        deactivations_df.select(
            "user_feed_id",
            "user_id",
            "changed_on",
            col("step").alias("deactivation_step"),
        )
        .withColumn("offset", explode_range(1, days))
        .withColumn("date", date_add("changed_on", "offset"))
    )
    spending_df = spending_df.drop("user_feed_id", "changed_on")
    return HotKeys(spending_df, "user_id").join(
        spending_df, alert_window_df, USER_DAY_KEY
    )
