"""Approximate aggregates using fixed-size sketches, for user sets that are too large to shuffle or store.

Distinct counts use theta sketches. Unlike with HyperLogLog, the estimate depends only on the set of
users, not on row order, duplicates or partitioning.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
    xxhash64,
)

from tallyvault.functions.calendar import explode_range, trailing_window_agg
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL

# A sketch retains 2**14 hashes (128 kB). It is exact up to that many users; above that, its standard error is 0.8%.
SKETCH_SIZE_LOG2 = 14

# The rank error of a quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def _user_sketch_agg() -> Column:
    # Hash the id first, because the sketch would ignore empty strings.
    return theta_sketch_agg(xxhash64("user_id"), SKETCH_SIZE_LOG2)


def build_approx_report(
    reportable_df: DataFrame, amount_col: str = AMOUNT_COL
) -> DataFrame:
    """Compute exact `sum_amount` and approximate distinct users per category, from raw or pre-aggregated rows."""
    return reportable_df.groupBy(CATEGORY_COL).agg(
        F.sum(amount_col).alias("sum_amount"),
        theta_sketch_estimate(_user_sketch_agg()).alias("approx_users"),
    )


def estimate_amount_quantiles(
    reportable_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the count of non-null amounts and an approximate `amount_p<percentile>` per percentile, by category."""
    quantiles = percentile_approx(
        AMOUNT_COL, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantile_cols = [
        get("quantiles", index).alias(f"amount_p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        reportable_df.filter(col(AMOUNT_COL).isNotNull())
        .groupBy(CATEGORY_COL)
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select(CATEGORY_COL, "row_count", *quantile_cols)
    )


def build_daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Build one mergeable `sketch` of users per date. Expects rows with a non-null user and date."""
    return transactions.groupBy("date").agg(_user_sketch_agg().alias("sketch"))


def estimate_trailing_users(
    sketches: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """For each date in the daily `sketches`, estimate the users of the preceding `n` days as `approx_users_<n>d`.

    Dates are partitioned into blocks as long as the longest window, so that sketches are merged in parallel. Each
    block also receives a copy of the previous block's sketches.
    """

    def estimate_users(days: int) -> Column:
        merged_sketch = trailing_window_agg(
            f"theta_union_agg(sketch, {SKETCH_SIZE_LOG2})", ["block"], days
        )
        return theta_sketch_estimate(merged_sketch).alias(f"approx_users_{days}d")

    return (
        sketches.withColumn("lent", explode_range(0, 1))
        .withColumn(
            "block", floor(unix_date("date") / max(window_lengths)) + col("lent")
        )
        .select("date", "lent", *map(estimate_users, window_lengths))
        .filter(col("lent") == 0)
        .drop("lent")
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float) -> DataFrame:
    """Find, in one pass, all users with at least `min_share` of the rows and none with less than half that share.

    A frequent-items sketch with 20 / `min_share` counters has an error below `min_share` / 4 of the rows, so the
    threshold is set midway between the two bounds.
    """
    top_k = call_function(
        "approx_top_k",
        col("user_id"),
        lit(ceil(2 / min_share)),
        lit(ceil(20 / min_share)),
    )
    return (
        transactions.filter(col("user_id").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("all_rows"))
        .select(inline("top").alias("user_id", "approx_rows"), "all_rows")
        .filter(col("approx_rows") >= 0.75 * min_share * col("all_rows"))
    )
