"""Lookback windows over each user's prior days, with skew handling for high-volume users.

A user's *daily count* is their number of distinct transaction ids on a day, blocked or not.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    rank,
    row_number,
    when,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.functions.calendar import trailing_window_agg
from tallyvault.operators.joins import union_by_name, try_broadcast
from tallyvault.operators.skew import HotKeys, apply_per_key
from tallyvault.sources.scratch import ScratchSpace

USER_KEY = ("user_id",)
USER_DAY_KEY = ["user_id", "date"]
FEATURE_KEY = ["transaction_id", *USER_DAY_KEY]


def has_user_and_date() -> Column:
    """Return whether `user_id` and `date` are both non-null."""
    return col("user_id").isNotNull() & col("date").isNotNull()


def filter_with_user_and_date(transactions: DataFrame) -> DataFrame:
    return transactions.filter(has_user_and_date())


def trailing_sum(
    column: str, days: int | None, nearest: int = 1, user: Sequence[str] = USER_KEY
) -> Column:
    """Sum `column` per user from `days` (None for unbounded) to `nearest` days back, defaulting to 0."""
    return coalesce(trailing_window_agg(f"sum({column})", user, days, nearest), lit(0))


def is_first_id_occurrence(partition_cols: Sequence[str]) -> Column:
    """Flag one row per date and transaction id in each partition. Date-range windows can reuse this sort."""
    window = Window.partitionBy(*partition_cols).orderBy("date", "transaction_id")
    return row_number().over(window) == rank().over(window)


def daily_counts(transactions: DataFrame) -> DataFrame:
    """Compute `cnt_daily` per user and date. A null user or date is grouped like any other value."""
    return transactions.groupBy(*USER_DAY_KEY).agg(
        count_distinct("transaction_id").alias("cnt_daily")
    )


def apply_to_daily_counts(
    transactions: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-user `transform` to the daily counts of rows with a non-null user and date.

    With one row per user and day, the size of any window in `transform` is bounded by the number of calendar days.
    """
    keys_df = filter_with_user_and_date(transactions).select(*FEATURE_KEY)
    return apply_per_key(
        keys_df,
        "user_id",
        lambda df: transform(daily_counts(df)),
        spread_by=["transaction_id"],
    )


class LookbackFeatures:
    """Adds lookback features to transactions, using a skew-aware strategy when `hot_keys` is given."""

    def __init__(self, hot_keys: HotKeys | None = None):
        self._hot = hot_keys

    @property
    def reads_rows_twice(self) -> bool:
        return self._hot is not None

    def add(
        self,
        df: DataFrame,
        features: Mapping[str, Column],
        sums: Sequence[str] = ("cnt_daily",),
        kinds: Sequence[str] = (),
        keys_only: bool = False,
    ) -> DataFrame:
        """Add `features` to `df`, or to its distinct (transaction id, user, date) keys if `keys_only` is set.

        Each feature is a window expression over the user's prior days, and is null if the user or date is null.
        It may sum the columns in `sums` (`cnt_daily` is computed here) and use the distinct values of the columns
        in `kinds`. This ensures the same result over raw rows as over rows pre-aggregated by day and `kinds`.
        """
        feature_cols = [
            when(has_user_and_date(), feature).alias(name)
            for name, feature in features.items()
        ]
        if self._hot is None:
            is_counted = col("is_first") & col("transaction_id").isNotNull()
            flagged_df = df.withColumn(
                "is_first", is_first_id_occurrence(USER_KEY)
            ).withColumn("cnt_daily", is_counted.cast("int"))
            features_df = flagged_df.select(
                *(FEATURE_KEY if keys_only else df.columns), "is_first", *feature_cols
            )
            return (features_df.filter("is_first") if keys_only else features_df).drop(
                "is_first"
            )
        daily_aggs = [daily_counts(df)] if "cnt_daily" in sums else []
        sum_exprs = sum_columns(*[name for name in sums if name != "cnt_daily"])
        if sum_exprs or kinds:
            daily_aggs.append(
                df.groupBy(*USER_DAY_KEY, *kinds).agg(count("*"), *sum_exprs)
            )
        daily_features = ScratchSpace(df.sparkSession).store(
            filter_with_user_and_date(union_by_name(daily_aggs))
            .select(*USER_DAY_KEY, *feature_cols)
            .distinct()
        )
        df = df.select(*FEATURE_KEY).distinct() if keys_only else df
        if (broadcast_features := try_broadcast(daily_features)) is not None:
            return df.join(broadcast_features, USER_DAY_KEY, "left")
        return self._hot.join(df, daily_features, USER_DAY_KEY, "left")


def apply_per_user(
    transactions: DataFrame,
    transform: Callable[[DataFrame, LookbackFeatures], DataFrame],
) -> DataFrame:
    """Apply `transform(df, lookback)`, which must process each user independently, to all transactions.

    Non-skewed users are shuffled once, and windows run over their raw rows. A hot user's rows stay distributed across
    partitions: windows run over that user's daily aggregates, and the results are materialized once and joined back.
    """
    hot_keys = HotKeys(transactions, "user_id")
    result = transform(hot_keys.others_by_key(transactions), LookbackFeatures())
    return (
        result.unionByName(
            transform(hot_keys.hot_rows(transactions), LookbackFeatures(hot_keys))
        )
        if hot_keys
        else result
    )
