"""Streaming jobs that maintain transaction tables and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, LongType, StringType

from tallyvault.functions.aggregates import sum_columns
from tallyvault.incremental.features import FeatureTable
from tallyvault.operators.feeds import delay_days, has_transaction_id
from tallyvault.operators.user_days import FEATURE_KEY, USER_DAY_KEY, has_user_and_date
from tallyvault.schemas import (
    TRANSACTION_COLUMNS,
    TRANSACTION_FEED_SCHEMA,
    TRANSACTIONS_SCHEMA,
    build_schema,
)
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.versioned import VersionedTable
from tallyvault.streaming.runner import FILES_PER_BATCH, LandingZone, deduplicate_stream

DAILY_COUNTS = build_schema(user_id=StringType(), date=DateType(), cnt_daily=LongType())


def stream_dedup_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once transaction feed, regardless of how late duplicates arrive.

    Appends to `deduplicated/table`.
    """
    folder = resolve_output_folder(spark, output_dir) / "deduplicated"
    table = VersionedTable(folder / "table", TRANSACTIONS_SCHEMA)
    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    feed_df = landing_zone.watch("transaction_feed")
    deduplicated_df = deduplicate_stream(feed_df.select(*TRANSACTION_COLUMNS))
    landing_zone.run_batches(
        deduplicated_df, table.append_and_fold, folder / "checkpoint", interval
    )
    return table.read()


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    open_days: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily transaction counts per user from the feed, accepting data up to `open_days` days late.

    Lateness is based on each message's own receipt time. A watermark is unsuitable because one far-future date
    would advance it past every day. Writes counts to `daily_counts/table` and rejected messages to `daily_counts/set_aside`.
    """
    folder = resolve_output_folder(spark, output_dir) / "daily_counts"
    counts_table = VersionedTable(folder / "table", DAILY_COUNTS, "date", gather=True)
    quarantine_table = VersionedTable(folder / "set_aside", TRANSACTION_FEED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            staged_df = scratch.store(batch_df)
            quarantine_table.append_and_fold(
                staged_df.filter(~col("is_accepted")), batch_id
            )
            increments_df = staged_df.filter("is_accepted").select(
                *USER_DAY_KEY, lit(1).alias("cnt_daily")
            )
            affected_dates = counts_table.partitions_of(increments_df)
            combined_df = counts_table.read(affected_dates).unionByName(increments_df)
            counts_table.replace_partitions(
                combined_df.groupBy(*USER_DAY_KEY).agg(*sum_columns("cnt_daily")),
                affected_dates,
                batch_id,
            )

    is_accepted = (
        has_transaction_id() & has_user_and_date() & delay_days().between(0, open_days)
    )
    # Null out all but the id, user and date of accepted messages so that corrections are dropped as duplicates.
    masked_cols = {
        name: when(~is_accepted, col(name))
        for name in TRANSACTION_FEED_SCHEMA.names
        if name not in FEATURE_KEY
    }
    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    feed_df = landing_zone.watch("transaction_feed")
    deduplicated_df = deduplicate_stream(
        feed_df.withColumns({"is_accepted": is_accepted, **masked_cols})
    )
    landing_zone.run_batches(
        deduplicated_df, process_batch, folder / "checkpoint", interval
    )
    return counts_table.read()


def stream_trailing_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_by: str = "day",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the trailing seven-day feature table, recomputing earlier values when late transactions arrive.

    Writes `live_features/table`. Each batch rewrites the dates it contains and the week after each. For a small
    table, set `stored_by` to week or month for coarser partitions and fewer files.
    """
    folder = resolve_output_folder(spark, output_dir) / "live_features"
    feature_table = FeatureTable(folder / "table", stored_by)
    landing_zone = LandingZone(spark, data_dir, files_per_batch)
    transactions_df = landing_zone.watch("bank_transactions")
    landing_zone.run_batches(
        transactions_df.select(*FEATURE_KEY),
        feature_table.add,
        folder / "checkpoint",
        interval,
    )
    return feature_table.read()
