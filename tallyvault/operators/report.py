"""The category report and its variants.

A transaction is *reportable* if it is not blocked and its user is active. Most operators here pre-aggregate
by category and user before joining to users. Each user then contributes at most one row per category to the
join, and counting those rows gives the distinct user count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    desc_nulls_first,
    get,
    grouping_id,
    isnull,
    last,
    lead,
    least,
    lit,
    rank,
    row_number,
    when,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.functions.calendar import DAYS_PER_WEEK, explode_range, month_start
from tallyvault.operators.joins import broadcast_if_small, join_null_safe
from tallyvault.operators.skew import salted_join
from tallyvault.operators.user_days import (
    LookbackFeatures,
    filter_with_user_and_date,
    apply_per_user,
    trailing_sum,
)
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL
from tallyvault.sources.scratch import ScratchSpace

CATEGORY_USER_KEY = [CATEGORY_COL, "user_id"]

# The transaction and user columns required by the base report.
REPORT_INPUT_COLUMNS = [*CATEGORY_USER_KEY, AMOUNT_COL, "is_blocked", "is_active"]


def filter_unblocked(transactions: DataFrame) -> DataFrame:
    """Keep rows where `is_blocked` is false. Rows with a null flag are dropped."""
    return transactions.filter(~col("is_blocked"))


def get_active_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct user ids that have at least one active row."""
    return (
        users.filter(col("is_active") & col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def resolve_user_status(users: DataFrame) -> DataFrame:
    """Deduplicate to one row per user, resolving `is_active` with the precedence true, false, null."""
    return (
        users.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("is_active").alias("is_active"))
    )


def filter_sums_by_active_users(user_sums: DataFrame, users: DataFrame) -> DataFrame:
    """Filter pre-aggregated rows to active users. Duplicates in `users` do not cause join fan-out."""
    # Use an inner join: Spark would push a semi join below the aggregation, where the data is still skewed by user.
    return user_sums.join(get_active_user_ids(users), "user_id")


def filter_reportable_transactions(
    transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the individual reportable transactions, for callers that cannot pre-aggregate."""
    return salted_join(
        filter_unblocked(transactions),
        get_active_user_ids(users),
        "user_id",
        "left_semi",
    )


def aggregate_user_sums(
    transactions: DataFrame, *dimensions: Column | str
) -> DataFrame:
    """Compute `sum_amount` and `row_count` of unblocked rows by category, user and any extra `dimensions`."""
    return (
        filter_unblocked(transactions)
        .groupBy(*CATEGORY_USER_KEY, *dimensions)
        .agg(F.sum(AMOUNT_COL).alias("sum_amount"), count("*").alias("row_count"))
    )


def rollup_to_category_user(user_sums: DataFrame) -> DataFrame:
    """Roll up finer-grained sums to one row per category and user."""
    return user_sums.groupBy(*CATEGORY_USER_KEY).agg(*sum_columns("sum_amount"))


def aggregate_category_totals(user_sums: DataFrame) -> DataFrame:
    """Build the report from input with one row per category and user."""
    return user_sums.groupBy(CATEGORY_COL).agg(
        *sum_columns("sum_amount"), count("*").alias("num_users")
    )


def category_report(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the total amount and distinct user count per category over reportable transactions."""
    return aggregate_category_totals(
        filter_sums_by_active_users(aggregate_user_sums(transactions), users)
    )


def inner_join_report(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build the report with inner join semantics: a user with three active rows adds each amount three times.

    The fan-out is never materialized. Each user's sum is multiplied by their number of active rows instead.
    """
    active_row_counts = (
        users.filter("is_active")
        .groupBy("user_id")
        .agg(count("*").alias("active_rows"))
    )
    user_sums = aggregate_user_sums(transactions).join(active_row_counts, "user_id")
    return aggregate_category_totals(
        user_sums.withColumn("sum_amount", col("sum_amount") * col("active_rows"))
    )


def get_report_sort_order(ascending: bool = False) -> list[Column]:
    """Return the sort order of a published report. Null sums sort as the largest, and ties are broken by category."""
    amount_order = (
        asc_nulls_last("sum_amount") if ascending else desc_nulls_first("sum_amount")
    )
    return [amount_order, asc_nulls_last(CATEGORY_COL)]


def with_amount_rank(report: DataFrame) -> DataFrame:
    """Add `amount_rank`, the rank by descending sum. The unpartitioned window only holds one row per category."""
    return report.withColumn(
        "amount_rank",
        rank().over(Window.orderBy(get_report_sort_order()[0])).cast("long"),
    )


def compare_reports(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Full outer join two reports on category and add a `verdict` comparing their values and ranks."""

    def rank_and_prefix(report: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "sum_amount": f"{prefix}_sum",
            "num_users": f"{prefix}_users",
            "amount_rank": f"{prefix}_rank",
        }
        return with_amount_rank(report).withColumnsRenamed(renames)

    def differs(measure: str) -> Column:
        return ~col(f"got_{measure}").eqNullSafe(col(f"expected_{measure}"))

    verdict = (
        when(isnull("got_rank"), "missing")
        .when(isnull("expected_rank"), "unexpected")
        .when(differs("sum") | differs("users"), "values")
        .when(differs("rank"), "order")
        .otherwise("equal")
    )
    joined = join_null_safe(
        rank_and_prefix(actual, "got"),
        rank_and_prefix(expected, "expected"),
        [CATEGORY_COL],
        "full",
    )
    return joined.withColumn("verdict", verdict)


def build_monthly_report(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build the report by month and category, with subtotals and a grand total. Users are distinct at each grain."""
    user_sums = filter_sums_by_active_users(
        aggregate_user_sums(transactions, month_start("date").alias("month_start")),
        users,
    )
    grain = get(
        lit(["month_category", "month", "category", "all"]), grouping_id().cast("int")
    )
    return (
        user_sums.cube("month_start", CATEGORY_COL)
        .agg(
            grain.alias("grain"),
            *sum_columns("sum_amount", "row_count"),
            count_distinct("user_id").alias("num_users"),
        )
        .select(
            "grain", "month_start", CATEGORY_COL, "sum_amount", "num_users", "row_count"
        )
    )


def rank_top_users(
    transactions: DataFrame, users: DataFrame, top_n: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the users ranked in the `top_n` by amount in each category. Tied users share a rank and are all kept.

    Ranks are computed on each category's `top_n` largest distinct sums. Each task applies that limit before the
    shuffle, so neither a large category nor a large tie is sorted in a single task.
    """
    user_sums = scratch.store(
        filter_sums_by_active_users(
            aggregate_user_sums(transactions.filter(col(AMOUNT_COL).isNotNull())), users
        )
    )
    distinct_sums = user_sums.groupBy(CATEGORY_COL, "sum_amount").agg(
        count("*").alias("users")
    )
    rank_window = Window.partitionBy(CATEGORY_COL).orderBy(desc("sum_amount"))
    ranks = (
        distinct_sums.withColumn("level", row_number().over(rank_window))
        .filter(col("level") <= top_n)
        .withColumn("user_rank", F.sum("users").over(rank_window) - col("users") + 1)
        .filter(col("user_rank") <= top_n)
    )
    category_totals = distinct_sums.groupBy(CATEGORY_COL).agg(
        F.sum(col("sum_amount") * col("users")).alias("category_amount")
    )
    top_sums = broadcast_if_small(
        scratch.store(join_null_safe(ranks, category_totals, [CATEGORY_COL]))
    )
    top_users = join_null_safe(user_sums, top_sums, [CATEGORY_COL, "sum_amount"])
    return top_users.select(
        *CATEGORY_USER_KEY, "sum_amount", "row_count", "user_rank", "category_amount"
    )


def build_rolling_report(
    transactions: DataFrame, users: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Build the report for each calendar day over the preceding `days` days.

    A user is counted only on their last transaction date within each window, so a date stops counting once
    their next one enters the window. This makes user counts additive, so only aggregates are exploded into windows.
    """
    daily_sums = filter_sums_by_active_users(
        aggregate_user_sums(transactions.filter(col("date").isNotNull()), "date"), users
    )
    days_to_next = datediff(
        lead("date").over(Window.partitionBy(*CATEGORY_USER_KEY).orderBy("date")),
        "date",
    )
    return (
        daily_sums.withColumn("reach", least(days_to_next, lit(days)))
        .groupBy(CATEGORY_COL, "date", "reach")
        .agg(*sum_columns("sum_amount"), count("*").alias("users"))
        .withColumn("offset", explode_range(1, days))
        .groupBy(date_add("date", "offset").alias("report_date"), CATEGORY_COL)
        .agg(
            *sum_columns("sum_amount"),
            F.sum(when(col("offset") <= col("reach"), col("users"))).alias("num_users"),
        )
    )


def build_velocity_report(
    transactions: DataFrame, users: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Build the report broken down by `total`, the user's transaction count over the preceding `days` days."""

    def aggregate_by_velocity(df: DataFrame, lookback: LookbackFeatures) -> DataFrame:
        with_velocity = lookback.add(df, {"total": trailing_sum("cnt_daily", days)})
        return filter_sums_by_active_users(
            aggregate_user_sums(with_velocity, "total"), users
        )

    user_sums = apply_per_user(
        transactions.filter(col("user_id").isNotNull()), aggregate_by_velocity
    )
    return user_sums.groupBy(CATEGORY_COL, "total").agg(
        *sum_columns("row_count", "sum_amount"), count("*").alias("num_users")
    )


def build_point_in_time_report(
    transactions: DataFrame, status_changes: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the report using each user's status as of the transaction date.

    `status_changes` has one row per user and `changed_on`, and `users` provides the initial status.
    Changes and daily sums are unioned into one timeline per user, and the status is forward-filled.
    """
    daily_sums = aggregate_user_sums(filter_with_user_and_date(transactions), "date")
    statuses = get_active_user_ids(users).select(
        "user_id", lit(True).alias("is_active"), lit(None).alias("date")
    )
    statuses = statuses.unionByName(
        status_changes.select("user_id", "is_active", col("changed_on").alias("date"))
    )
    timeline_window = Window.partitionBy("user_id").orderBy(
        asc_nulls_first("date"), isnull("is_active")
    )
    status = last("is_active", ignorenulls=True).over(
        timeline_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = daily_sums.unionByName(statuses, allowMissingColumns=True).withColumn(
        "status", status
    )
    return aggregate_category_totals(
        rollup_to_category_user(
            timeline.filter(col("status") & col("row_count").isNotNull())
        )
    )
