"""Lookback features over a user's activity in the days before a transaction. Windows always exclude the current day."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    inline_outer,
    lag,
    lead,
    lit,
    sequence,
    size,
    unix_date,
    when,
    zeroifnull,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.functions.calendar import (
    DAYS_PER_WEEK,
    explode_range,
    trailing_window_agg,
    is_in_lookback_window,
)
from tallyvault.operators.joins import union_by_name
from tallyvault.operators.ordering import asc_nulls_last
from tallyvault.operators.skew import HotKeys, apply_per_key, repartition_by_size
from tallyvault.operators.user_days import (
    FEATURE_KEY,
    USER_KEY,
    USER_DAY_KEY,
    LookbackFeatures,
    daily_counts,
    filter_with_user_and_date,
    has_user_and_date,
    is_first_id_occurrence,
    apply_to_daily_counts,
    apply_per_user,
    trailing_sum,
)
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, TRANSACTION_COLUMNS

# Range join block size, in lookback windows. Larger blocks replicate fewer days but compare more candidate pairs.
LOOKBACKS_PER_BLOCK = 4


def trailing_count(transactions: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute `total`, the sum of the user's daily counts over the preceding `days` days, per distinct id, user and date.

    A transaction id used on two days counts twice. The result is sorted by user and date.
    """

    def with_weights(keys: DataFrame, user: Sequence[str]) -> DataFrame:
        return keys.withColumn("ids", col("transaction_id").isNotNull().cast("int"))

    return _compute_sorted_totals(
        filter_with_user_and_date(transactions),
        with_weights,
        lambda user: trailing_sum("ids", days, user=user),
    )


def trailing_distinct_count(
    transactions: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Like `trailing_count`, but ids are distinct over the whole window, and rows with a null user or date get 0."""
    return _compute_sorted_totals(
        transactions,
        partial(_with_id_reuse_weights, days=days),
        partial(_trailing_distinct_id_count, days=days),
    )


def _compute_sorted_totals(
    transactions: DataFrame,
    with_weights: Callable[[DataFrame, Sequence[str]], DataFrame],
    total_expr: Callable[[Sequence[str]], Column],
) -> DataFrame:
    """Return each distinct id, user and date with its `total`, sorted by user and date with nulls last.

    `with_weights` adds the columns that the window expression `total_expr` sums. Both receive the user key columns.

    A single range shuffle both sorts the rows and co-locates each regular user's rows for the window. Totals for hot
    users are precomputed from their daily sums, so the shuffle can split their rows across partitions.
    """
    key_rows = transactions.select(*FEATURE_KEY)
    user_cols = USER_KEY
    hot_keys = HotKeys(key_rows, "user_id")
    pending = hot_keys.other_rows(key_rows).withColumn(
        "total", when(~has_user_and_date(), lit(0).cast("long"))
    )
    if hot_keys:
        hot_df = with_weights(
            hot_keys.distinct_hot_rows(key_rows, ["transaction_id"]), user_cols
        )
        hot_totals = LookbackFeatures(hot_keys).add(
            hot_df,
            {"total": total_expr(user_cols)},
            sums=hot_df.drop(*FEATURE_KEY).columns,
        )
        # The two extra key columns are null for regular users.
        user_cols = ["user_id", "hot_date", "hot_id"]
        hot_totals = hot_totals.selectExpr(
            *FEATURE_KEY, "total", "date AS hot_date", "transaction_id AS hot_id"
        )
        pending = pending.unionByName(
            hot_totals.fillna(0, "total"), allowMissingColumns=True
        )
    range_partitioned = repartition_by_size(
        pending, asc_nulls_last(user_cols), hot_keys.estimated_total, in_order=True
    )
    deduplicated = range_partitioned.withColumn(
        "is_first", is_first_id_occurrence(user_cols)
    ).filter("is_first")
    totals = with_weights(deduplicated, user_cols).select(
        *FEATURE_KEY, coalesce("total", total_expr(user_cols)).alias("total")
    )
    return totals.sortWithinPartitions(*asc_nulls_last(USER_DAY_KEY))


def _with_id_reuse_weights(
    keys: DataFrame, user: Sequence[str], days: int
) -> DataFrame:
    """Add 0/1 weights to `keys`: the row has an id (`ids`), which occurred earlier (`repeats`) or occurs later (`recurs`).

    Only occurrences for the same user and at most `days` days apart are considered. Duplicate rows are adjacent
    in the window and each weight is assigned to only one of them, so the input need not be deduplicated.
    """
    id_window = Window.partitionBy(*user, "transaction_id").orderBy("date")
    has_id = col("transaction_id").isNotNull()
    days_since_previous = datediff("date", lag("date").over(id_window))
    days_to_next = datediff(lead("date").over(id_window), "date")
    weights = {
        "ids": has_id & ~days_since_previous.eqNullSafe(0),
        "repeats": has_id & days_since_previous.between(1, days),
        "recurs": has_id & days_to_next.between(1, days),
    }
    return keys.withColumns(
        {name: condition.cast("int") for name, condition in weights.items()}
    )


def _trailing_distinct_id_count(user: Sequence[str], days: int) -> Column:
    """Count distinct ids over the preceding `days` days from `_with_id_reuse_weights`, without collecting a set of ids.

    The count is the number of id occurrences in the window minus the pairs of consecutive occurrences inside it.
    Those are the pairs that ended before the current day, excluding the ones that started before the window.
    """
    pairs_in_window = trailing_sum("repeats", None, user=user) - trailing_sum(
        "recurs", None, nearest=days + 1, user=user
    )
    return trailing_sum("ids", days, user=user) - pairs_in_window


def find_total_mismatches(
    transactions: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find the user-days on which reused ids make `summed_total` exceed `distinct_total`."""
    total_cols = [
        trailing_sum("ids", days).alias("summed_total"),
        _trailing_distinct_id_count(USER_KEY, days).alias("distinct_total"),
    ]

    def find_mismatches(df: DataFrame) -> DataFrame:
        daily = (
            _with_id_reuse_weights(df, USER_KEY, days)
            .groupBy(*USER_DAY_KEY)
            .agg(*sum_columns("ids", "repeats", "recurs"))
        )
        return daily.select(*USER_DAY_KEY, *total_cols).filter(
            col("summed_total") != col("distinct_total")
        )

    return apply_per_key(
        filter_with_user_and_date(transactions).select(*FEATURE_KEY),
        "user_id",
        find_mismatches,
        spread_by=["transaction_id"],
    )


def trailing_count_by_range_join(
    transactions: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute `trailing_count` without window functions, by joining each row to the user's days in its lookback range.

    The join key is the user and date block, so each day is replicated to one or two blocks rather than to every window
    containing it. Regular users' rows are shuffled once. Hot users are range joined at daily grain, so their rows stay distributed.
    """

    def date_block(days_ahead: int = 0) -> Column:
        return floor((unix_date("date") + days_ahead) / (LOOKBACKS_PER_BLOCK * days))

    def sum_lookback_counts(df: DataFrame, daily: DataFrame) -> DataFrame:
        prior_days = daily.select(
            *USER_DAY_KEY,
            "cnt_daily",
            explode(sequence(date_block(1), date_block(days))),
        )
        prior_days = prior_days.toDF(
            "earlier_user", "earlier_date", "cnt_daily", "seen_from"
        )
        same_user_and_block = (col("user_id") == col("earlier_user")) & (
            col("block") == col("seen_from")
        )
        joined = df.join(
            prior_days,
            same_user_and_block & datediff("date", "earlier_date").between(1, days),
            "left",
        )
        return (
            joined.groupBy(*df.columns)
            .agg(zeroifnull(F.sum("cnt_daily")).alias("total"))
            .drop("block")
        )

    key_rows = filter_with_user_and_date(transactions).select(*FEATURE_KEY)
    hot_keys = HotKeys(key_rows, "user_id")
    regular_df = hot_keys.other_rows(key_rows).withColumn("block", date_block())
    regular_df = repartition_by_size(
        regular_df,
        ["user_id", "block"],
        hot_keys.estimated_total - hot_keys.estimated_rows,
    ).distinct()
    totals = sum_lookback_counts(
        regular_df,
        regular_df.groupBy(*USER_DAY_KEY, "block").agg(
            count("transaction_id").alias("cnt_daily")
        ),
    )
    if not hot_keys:
        return totals
    hot_df = hot_keys.hot_rows(key_rows)
    hot_totals = sum_lookback_counts(
        hot_df.select(*USER_DAY_KEY).distinct().withColumn("block", date_block()),
        daily_counts(hot_df),
    )
    return totals.unionByName(
        hot_keys.join(hot_df.distinct(), hot_totals, USER_DAY_KEY)
    )


def compare_totals(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return `total`, `stored_total`, `stored_rows` and `is_equal` for each id, user and date in either feature table."""
    stored_totals = stored.select(
        *FEATURE_KEY, col("total").alias("stored_total"), lit(1).alias("stored_rows")
    )
    combined = repartition_by_size(
        union_by_name([expected, stored_totals]), FEATURE_KEY, stored.count()
    )
    combined = combined.groupBy(*FEATURE_KEY).agg(
        *sum_columns("total", "stored_total", "stored_rows")
    )
    is_equal = (col("total") == col("stored_total")) & (col("stored_rows") == 1)
    return combined.fillna(0, "stored_rows").withColumn(
        "is_equal", is_equal.eqNullSafe(True)
    )


def join_lookback_days(transactions: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Pair each user-day with the user's days in its lookback window, or with nulls if there are none.

    This is a left self-join on a date range, implemented with a window frame to avoid comparing pairs outside the range.
    """

    def explode_prior_days(daily: DataFrame) -> DataFrame:
        prior_days = trailing_window_agg(
            "collect_list(struct(date AS earlier_date, cnt_daily))", USER_KEY, days
        )
        return daily.withColumn("earlier", prior_days).select(
            *USER_DAY_KEY, inline_outer("earlier")
        )

    days_before = datediff("date", "earlier_date").alias("days_before")
    return apply_to_daily_counts(transactions, explode_prior_days).select(
        *USER_DAY_KEY, "earlier_date", days_before, "cnt_daily"
    )


def daily_series(transactions: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Compute `cnt_daily` and `total` for each of a user's transaction dates and the `days` calendar days after it."""

    def densify_dates(daily: DataFrame) -> DataFrame:
        is_transaction_date = col("offset") == 0
        return (
            daily.withColumn("offset", explode_range(0, days))
            .groupBy("user_id", date_add("date", "offset").alias("date"))
            .agg(
                F.sum(when(is_transaction_date, col("cnt_daily")).otherwise(0)).alias(
                    "cnt_daily"
                ),
                F.sum(when(is_transaction_date, 0).otherwise(col("cnt_daily"))).alias(
                    "total"
                ),
            )
        )

    return apply_to_daily_counts(transactions, densify_dates)


def build_snapshot(
    transactions: DataFrame,
    user_ids: DataFrame,
    as_of: Column,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """For each user in `user_ids`, return the `total` on the `as_of` date and the last transaction date before it."""
    date_and_id_in_window = [
        when(is_in_lookback_window(as_of, days), col(name))
        for name in ("date", "transaction_id")
    ]
    user_features = (
        transactions.filter(col("date") < as_of)
        .groupBy("user_id")
        .agg(
            count_distinct(*date_and_id_in_window).alias("total"),
            F.max("date").alias("last_date"),
        )
    )
    return user_ids.join(user_features, "user_id", "left").select(
        "user_id",
        as_of.alias("as_of_date"),
        zeroifnull("total").alias("total"),
        "last_date",
    )


def activity_spells(transactions: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Sessionize each user's transaction dates into activity spells. A gap of more than `days` days starts a new one."""
    user_window = Window.partitionBy("user_id").orderBy("date")

    def sessionize(daily: DataFrame) -> DataFrame:
        return (
            daily.withColumn("pause", datediff("date", lag("date").over(user_window)))
            .withColumn("spell", count_if(col("pause") > days).over(user_window))
            .groupBy("user_id", "spell")
            .agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                count("*").alias("active_days"),
                F.sum("cnt_daily").alias("transaction_count"),
            )
        )

    return apply_to_daily_counts(transactions, sessionize).drop("spell")


def wide_features(
    transactions: DataFrame,
    count_days: Sequence[int] = (1, DAYS_PER_WEEK, 30),
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Compute features per transaction: counts over `count_days`; amount, blocked rows and categories over `days`; and recency."""
    features = {
        **{
            f"count_{window_days}d": trailing_sum("cnt_daily", window_days)
            for window_days in count_days
        },
        f"amount_{days}d": trailing_sum(AMOUNT_COL, days),
        f"blocked_{days}d": trailing_sum("blocked", days),
        f"categories_{days}d": size(
            trailing_window_agg(f"collect_set({CATEGORY_COL})", USER_KEY, days)
        ).cast("long"),
        "days_since_previous": datediff(
            "date", trailing_window_agg("max(date)", USER_KEY, None)
        ),
    }

    def compute_features(df: DataFrame, lookback: LookbackFeatures) -> DataFrame:
        deduplicated = df.distinct().withColumn(
            "blocked", col("is_blocked").cast("int")
        )
        return lookback.add(
            deduplicated,
            features,
            ["cnt_daily", AMOUNT_COL, "blocked"],
            kinds=[CATEGORY_COL],
            keys_only=True,
        )

    return apply_per_user(
        filter_with_user_and_date(transactions).select(*TRANSACTION_COLUMNS),
        compute_features,
    )
