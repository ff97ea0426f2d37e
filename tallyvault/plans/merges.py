"""Batch jobs that incrementally update stored tables from the feeds.

The first run for an `output_dir` initializes the target there from the source table. Every run then merges
the feed. Runs are idempotent: they can be interrupted and retried without losing or duplicating data.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    input_file_block_start,
    input_file_name,
    last_day,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType

from tallyvault.functions.calendar import DAYS_PER_WEEK, month_start
from tallyvault.incremental.agreements import AgreementHistory
from tallyvault.incremental.features import FeatureTable
from tallyvault.incremental.report import IncrementalReport
from tallyvault.incremental.transactions import ChangeLog, TransactionTable
from tallyvault.incremental.users import UserTable
from tallyvault.operators import feeds
from tallyvault.operators.joins import join_null_safe
from tallyvault.operators.timeline import is_placeable
from tallyvault.operators.user_days import FEATURE_KEY, filter_with_user_and_date
from tallyvault.schemas import (
    CATEGORY_COL,
    TRANSACTION_COLUMNS,
    TRANSACTIONS_SCHEMA,
    build_schema,
)
from tallyvault.session import default_settings
from tallyvault.sources.scratch import (
    ScratchSpace,
    resolve_output_folder,
    releasing_scratch,
)
from tallyvault.sources.tables import publish_table, read_report_inputs, read_table
from tallyvault.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Step number of a derived table's initial load from the stored transactions. Change log steps come after it.
STORED_STEP = 0

# A backfill stages its input partitioned by month if the average input split spans more pending months than this.
MAX_MONTHS_PER_SPLIT = 3

# Months per staged copy. Limits the size of the copy and the number of open files per task.
MONTHS_PER_COPY = 16


def append_new_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine stored transactions and feed transactions into one deduplicated table.

    Maintains `distinct_transactions`, partitioned by date, where `is_new` flags rows found only in the feed.
    """
    location = resolve_output_folder(spark, output_dir) / "distinct_transactions"
    target = VersionedTable(
        location,
        build_schema(TRANSACTIONS_SCHEMA, is_new=BooleanType()),
        "date",
        gather=True,
    )
    if not target.exists:
        target.replace(
            read_table(spark, data_dir, "bank_transactions")
            .distinct()
            .withColumn("is_new", lit(False))
        )
    incoming = (
        read_table(spark, data_dir, "transaction_feed")
        .select(*TRANSACTION_COLUMNS)
        .distinct()
    )
    existing = target.read(target.partitions_of(incoming)).drop("is_new")
    # A direct anti join would shuffle all existing rows. Semi join first so that a small feed can be broadcast.
    matched = join_null_safe(existing, incoming, TRANSACTION_COLUMNS, "left_semi")
    target.append(
        join_null_safe(incoming, matched, TRANSACTION_COLUMNS, "left_anti").withColumn(
            "is_new", lit(True)
        )
    )
    return target.read()


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected transactions from the feed into the stored transactions.

    Maintains `merged_transactions`, partitioned by date. Messages with no id are quarantined in `messages_without_id`.
    """
    output = resolve_output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "transaction_feed")
    publish_table(
        output / "messages_without_id", feed.filter(~feeds.has_transaction_id())
    )
    target = TransactionTable(
        output / "merged_transactions", read_table(spark, data_dir, "bank_transactions")
    )
    with ScratchSpace(spark) as scratch:
        target.merge(feed, scratch)
    return target.read()


def upsert_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert status changes from the feed into the user table, keeping one current row per user.

    Maintains `merged_users`. Invalid messages are quarantined in `unusable_status_messages`.
    """
    output = resolve_output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "user_feed")
    publish_table(
        output / "unusable_status_messages", feed.filter(~feeds.is_usable_status())
    )
    target = UserTable(
        output / "merged_users", read_table(spark, data_dir, "bank_users")
    )
    target.merge(feed)
    return target.read().drop("changed_on")


def merge_agreement_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge agreement states into the SCD Type 2 dimension, adding a version only when a tracked attribute changes.

    Maintains the history table `merged_agreements` and the underlying `agreement_states`. Versions and messages
    with no agreement id or start date are quarantined in `unplaced_states`.
    """
    output = resolve_output_folder(spark, output_dir)
    dimension = read_table(spark, data_dir, "dim_dep_agreement")
    feed = read_table(spark, data_dir, "agreement_feed")
    invalid_states = dimension.unionByName(feed, allowMissingColumns=True).filter(
        ~is_placeable()
    )
    publish_table(output / "unplaced_states", invalid_states)
    history = AgreementHistory(
        output / "merged_agreements", output / "agreement_states"
    )
    history.start_from(dimension)
    with ScratchSpace(spark) as scratch:
        history.merge_with_keys(feed, scratch)
    return history.versions()


def _record_feed_changes(
    change_log: ChangeLog, data_dir: str, scratch: ScratchSpace
) -> None:
    feed = read_table(scratch.spark, data_dir, "transaction_feed")
    change_log.record(feed, max(change_log.last_step, STORED_STEP) + 1, scratch)


def refresh_category_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the report with new and corrected transactions, and return its old and new values.

    Maintains `report_state` and `transaction_changes`, and writes the result to `refreshed_report`.
    Old values predate the last feed that changed any data, so a restart or rerun returns the same result.
    """
    output = resolve_output_folder(spark, output_dir)
    transactions, users = read_report_inputs(spark, data_dir)
    report = IncrementalReport(output / "report_state", users)
    change_log = ChangeLog(output / "transaction_changes", transactions)
    if report.last_step < STORED_STEP:
        report.add(transactions, STORED_STEP)
    with ScratchSpace(spark) as scratch:
        _record_feed_changes(change_log, data_dir, scratch)
    report.follow(change_log)
    old_report = (
        report.read_previous() if report.last_step > STORED_STEP else report.read()
    )
    old_report = old_report.withColumnsRenamed(
        {"sum_amount": "old_sum_amount", "num_users": "old_num_users"}
    )
    comparison = join_null_safe(old_report, report.read(), [CATEGORY_COL], "full")
    return publish_table(
        output / "refreshed_report",
        comparison.fillna(0, ["old_num_users", "num_users"]),
    )


def refresh_trailing_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_by: str = "month",
) -> DataFrame:
    """Update the feature table with late-arriving and corrected transactions, and return the changed rows.

    Maintains `refreshed_features`, partitioned by day, week or month, and `transaction_changes`.
    Writes the changed rows to `feature_changes`.
    """
    output = resolve_output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "bank_transactions")
    features = FeatureTable(output / "refreshed_features", stored_by)
    change_log = ChangeLog(output / "transaction_changes", transactions)
    if features.last_step < STORED_STEP:
        features.build(transactions, STORED_STEP)
    with ScratchSpace(spark) as scratch:
        _record_feed_changes(change_log, data_dir, scratch)
        revision = features.revision_from(change_log, scratch)
        # Publish before committing: a restart after the commit would find no changes to report.
        changed_rows = publish_table(
            output / "feature_changes", revision.changed_rows()
        )
        features.commit(revision)
    return changed_rows


def _copy_by_month(
    transactions: DataFrame, months: list[date], scratch: ScratchSpace
) -> DataFrame:
    """Stage the ids, users and dates needed for each of `months` (sorted ascending), partitioned by `month`."""
    in_range = col("date").between(
        date_sub(lit(months[0]), DAYS_PER_WEEK), last_day(lit(months[-1]))
    )
    target_month = explode(
        array_distinct(
            array(month_start("date"), month_start(date_add("date", DAYS_PER_WEEK)))
        )
    )
    keys = (
        filter_with_user_and_date(transactions)
        .filter(in_range)
        .select(*FEATURE_KEY, target_month.alias("month"))
    )
    # One concurrent writer per month avoids sorting each split, and small row groups limit memory per writer.
    options = {
        "parquet.block.size": 2 << 20,
        "parquet.enable.dictionary": False,
        "compression": "zstd",
    }
    path = f"{scratch}/by_month"
    with default_settings(
        scratch.spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(months) + 1)},
    ):
        keys.filter(col("month").isin(months)).write.options(**options).partitionBy(
            "month"
        ).parquet(path)
    return scratch.spark.read.schema(keys.schema).parquet(path)


def backfill_trailing_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill the feature table by month, with correct values across month boundaries, and summarise each month.

    Maintains `backfilled_features`. Existing months are skipped unless `redo` is set.
    Each month reads only its own dates plus a one-week lookback, and is committed separately. If the input files
    span many months, the input is first staged in scratch space, partitioned by month, to avoid repeated full scans.
    """
    features = FeatureTable(
        resolve_output_folder(spark, output_dir) / "backfilled_features", "month"
    )
    transactions = read_table(spark, data_dir, "bank_transactions")
    dates = filter_with_user_and_date(transactions).select(
        "date", lit(True).alias("is_input")
    )
    if redo:
        # Include existing months so that any with no remaining source transactions are cleared.
        dates = dates.union(features.read().select("date", lit(False)))
    if first_month is not None:
        dates = dates.filter(col("date") >= first_month.replace(day=1))
    if last_month is not None:
        dates = dates.filter(col("date") <= last_day(lit(last_month)))
    split_id = when(
        col("is_input"), xxhash64(input_file_name(), input_file_block_start())
    )
    month_splits = dates.select(
        month_start("date").alias("month"), split_id.alias("split")
    ).distinct()
    split_counts = dict(
        month_splits.rollup("month").agg(count_distinct("split")).collect()
    )
    total_splits = split_counts.pop(None, 0)
    pending_months = [
        month
        for month in sorted(split_counts)
        if redo or not features.has_period(month)
    ]
    for batch_start in range(0, len(pending_months), MONTHS_PER_COPY):
        months = pending_months[batch_start : batch_start + MONTHS_PER_COPY]
        needs_staging = (
            sum(split_counts[month] for month in months)
            > MAX_MONTHS_PER_SPLIT * total_splits
        )
        with ScratchSpace(spark) as scratch:
            staged = (
                _copy_by_month(transactions, months, scratch) if needs_staging else None
            )
            for month in months:
                with releasing_scratch():
                    features.rebuild(
                        (
                            transactions
                            if staged is None
                            else staged.filter(col("month") == month)
                        ),
                        month,
                    )
                log.info("backfilled %s", f"{month:%Y-%m}")
    return (
        features.read()
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            F.sum("total").alias("sum_total"),
            F.max("total").alias("max_total"),
        )
    )
