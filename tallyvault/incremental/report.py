"""The category report, maintained incrementally without rescanning historical transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sign, when
from pyspark.sql.types import IntegerType, LongType, StringType

from tallyvault.functions.aggregates import sum_columns
from tallyvault.incremental.transactions import ChangeLog
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.report import (
    CATEGORY_USER_KEY,
    get_active_user_ids,
    filter_unblocked,
)
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, REPORT_SCHEMA, build_schema
from tallyvault.sources.files import Location
from tallyvault.sources.lookups import lookup_by_keys
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.versioned import VersionedTable

# Each measure can be retracted by adding its negation. `amount_count` distinguishes a zero sum from a null sum.
MEASURES_SCHEMA = build_schema(
    row_count=LongType(), amount_count=LongType(), sum_amount=LongType()
)
CATEGORY_TOTALS_SCHEMA = build_schema(
    build_schema(transaction_category_id=IntegerType()), MEASURES_SCHEMA
)
USER_TOTALS_SCHEMA = build_schema(CATEGORY_TOTALS_SCHEMA, user_id=StringType())

# Compact the log of per-user sums after this many steps.
STEPS_PER_FOLD = 16


def compute_weighted_sums(changes_df: DataFrame) -> DataFrame:
    """Aggregate unblocked transactions by category and user. `weight` is 1 for inserts and -1 for retractions."""
    weight = col("weight").cast("long")
    return (
        filter_unblocked(changes_df)
        .groupBy(*CATEGORY_USER_KEY)
        .agg(
            F.sum(weight).alias("row_count"),
            F.sum(when(col(AMOUNT_COL).isNotNull(), weight)).alias("amount_count"),
            F.sum(weight * col(AMOUNT_COL)).alias("sum_amount"),
        )
    )


def compute_net_sums(sums_df: DataFrame) -> DataFrame:
    """Sum a log of `compute_weighted_sums` results, keeping the (category, user) pairs that still have rows."""
    net_df = (
        sums_df.groupBy(*CATEGORY_USER_KEY)
        .agg(*sum_columns(*MEASURES_SCHEMA.names))
        .filter(col("row_count") > 0)
    )
    return net_df.withColumn(
        "sum_amount", when(col("amount_count") > 0, col("sum_amount"))
    )


class IncrementalReport:
    """Report totals backed by a log of sums per category and user.

    Each step appends to the log and applies its delta to the totals. A user is added to a category's distinct
    user count when their row count in that category rises above 0, and removed when it drops to 0.
    The active users in `users` are snapshotted on the first run and stay fixed for the lifetime of the report.
    The snapshot and the log are sorted by user, so a small step reads only the data around its own user IDs.
    """

    def __init__(self, location: Location, users: DataFrame):
        self._active = VersionedTable(
            location / "active_users",
            build_schema(user_id=StringType()),
            sort_by="user_id",
        )
        if not self._active.exists:
            self._active.replace(get_active_user_ids(users))
        self._totals = VersionedTable(
            location / "report",
            build_schema(CATEGORY_TOTALS_SCHEMA, num_users=LongType()),
        )
        self._sums = VersionedTable(
            location / "sums", USER_TOTALS_SCHEMA, sort_by="user_id"
        )

    @property
    def last_step(self) -> int:
        return self._sums.last_step

    def read(self) -> DataFrame:
        return self._totals.read().select(*REPORT_SCHEMA.names)

    def read_previous(self) -> DataFrame:
        """Return the report as it was before the last update."""
        return self._totals.read_previous().select(*REPORT_SCHEMA.names)

    def add(self, transactions_df: DataFrame, step: int) -> None:
        self._apply(transactions_df.withColumn("weight", lit(1)), step)

    def follow(self, change_log: ChangeLog) -> None:
        """Apply the pending steps of `change_log` to the report."""
        self.catch_up()
        if change_log.last_step > self.last_step:
            self._apply(change_log.changes_after(self.last_step), change_log.last_step)

    def catch_up(self) -> None:
        """Apply any logged steps missing from the totals, for example after an interrupted run."""
        if self._totals.last_step == self.last_step:
            return
        new_sums_df = self._sums.read_after(self._totals.last_step)
        current_row_count = F.sum("all_rows")
        user_count_delta = (
            (sign(current_row_count) - sign(current_row_count - F.sum("row_count")))
            .cast("long")
            .alias("num_users")
        )
        with ScratchSpace(new_sums_df.sparkSession) as scratch:
            history_df = lookup_by_keys(self._sums, new_sums_df, scratch).select(
                *CATEGORY_USER_KEY, col("row_count").alias("all_rows")
            )
            deltas_df = (
                union_by_name([new_sums_df, history_df])
                .groupBy(*CATEGORY_USER_KEY)
                .agg(*sum_columns(*MEASURES_SCHEMA.names), user_count_delta)
                .drop("user_id")
            )
            totals_df = (
                deltas_df.unionByName(self._totals.read())
                .groupBy(CATEGORY_COL)
                .agg(*sum_columns(*MEASURES_SCHEMA.names, "num_users"))
            )
            totals_df = totals_df.withColumn(
                "sum_amount", when(col("amount_count") > 0, col("sum_amount"))
            )
            self._totals.replace(totals_df.filter(col("row_count") > 0), self.last_step)
        self._fold_sums()

    def _fold_sums(self) -> None:
        """Compact the log if needed. The base holds most of the data and is rewritten only once the deltas outgrow it."""
        if len(self._sums.folders) > STEPS_PER_FOLD:
            base_size, *delta_sizes = self._sums.folder_sizes()
            if len(delta_sizes) > 1 and sum(delta_sizes) < base_size:
                _, deltas_df = self._sums.first_and_later_writes()
                self._sums.replace_later_writes(
                    deltas_df.groupBy(*CATEGORY_USER_KEY).agg(
                        *sum_columns(*MEASURES_SCHEMA.names)
                    )
                )
            else:
                self._sums.replace(compute_net_sums(self._sums.read()))

    def _apply(self, changes_df: DataFrame, step: int) -> None:
        with ScratchSpace(self._sums.location.spark) as scratch:
            sums_df = scratch.store(compute_weighted_sums(changes_df))
            self._sums.append(
                sums_df.join(
                    lookup_by_keys(self._active, sums_df, scratch),
                    "user_id",
                    "left_semi",
                ),
                step,
            )
        self.catch_up()
