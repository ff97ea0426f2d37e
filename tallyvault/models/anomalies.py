"""Detect anomalous user-days: an unusually high or low transaction count or amount, or a long preceding gap.

Each measure is modeled on a log scale as a weekday effect, estimated across all users, plus a per-user mean and
standard deviation. The user baseline is leave-one-out, so an outlier cannot mask itself by shifting its own
baseline, and estimates from short histories are shrunk toward the population.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    dayofweek,
    desc,
    expm1,
    greatest,
    lag,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from tallyvault.operators.ordering import number_rows
from tallyvault.operators.skew import apply_per_key
from tallyvault.operators.user_days import USER_DAY_KEY, filter_with_user_and_date
from tallyvault.schemas import AMOUNT_COL
from tallyvault.sources.scratch import ScratchSpace

MEASURES = ("count", "amount", "pause")

# Weight of the population prior, in days of a user's own history.
PRIOR_DAYS = 5

# Floor on the log-scale standard deviation. Without it, any change would be flagged for a very regular user.
MIN_SPREAD = 0.25


def day_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate distinct rows per user and day into `day_count`, `day_amount` (sum of absolute amounts) and `day_pause`.

    `day_pause` is the number of immediately preceding days without a transaction, or 0 on a user's first day.
    """
    gap_days = (
        datediff(
            "date", lag("date").over(Window.partitionBy("user_id").orderBy("date"))
        )
        - 1
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        gross_amount = zeroifnull(F.sum(F.abs(col(AMOUNT_COL).cast("long"))))
        daily_df = (
            df.distinct()
            .groupBy(*USER_DAY_KEY)
            .agg(F.count("*").alias("day_count"), gross_amount.alias("day_amount"))
        )
        return daily_df.withColumn("day_pause", coalesce(gap_days, lit(0)))

    return apply_per_key(
        filter_with_user_and_date(transactions),
        "user_id",
        aggregate_daily,
        spread_by=transactions.drop("user_id").columns,
    )


def score_days(days: DataFrame) -> DataFrame:
    """Add each measure's baseline (`usual_<measure>`) and z-score (`<measure>_excess`), plus a combined `score`."""
    days = days.withColumn("weekday", dayofweek("date"))
    weekday_stats = days.groupBy("weekday").agg(
        *[
            avg(log1p(f"day_{measure}")).alias(f"{measure}_level")
            for measure in MEASURES
        ],
        *[
            var_pop(log1p(f"day_{measure}")).alias(f"{measure}_variance")
            for measure in MEASURES
        ],
    )
    # Safe to broadcast: one row per weekday.
    z_scores_df = days.join(broadcast(weekday_stats), "weekday").select(
        *USER_DAY_KEY, *[column for measure in MEASURES for column in _compare(measure)]
    )
    squares = [
        greatest(deviation, lit(0.0)) ** 2
        for deviation in _directional_deviations().values()
    ]
    return z_scores_df.withColumn("score", sqrt(sum(squares)))


def rank_for_review(
    scored_df: DataFrame, min_score: float, scratch: ScratchSpace
) -> DataFrame:
    """Return the days scoring at least `min_score`, ranked from 1, with their largest deviation as `reason`."""
    candidates = [
        struct(deviation.alias("size"), lit(name).alias("name"))
        for name, deviation in _directional_deviations().items()
    ]
    reason = greatest(*candidates)["name"]
    anomalies = scored_df.filter(col("score") >= min_score).withColumn("reason", reason)
    return number_rows(
        anomalies, [desc("score"), *map(asc, USER_DAY_KEY)], "review_rank", scratch
    )


def _directional_deviations() -> dict[str, Column]:
    """Map each anomaly reason to its directional z-score. A shorter gap than usual is not an anomaly."""
    count, amount, pause = (col(f"{measure}_excess") for measure in MEASURES)
    return {
        "count": count,
        "low_count": -count,
        "amount": amount,
        "low_amount": -amount,
        "silence": pause,
    }


def _compare(measure: str) -> list[Column]:
    user_window = Window.partitionBy("user_id")
    deviation = log1p(f"day_{measure}") - col(f"{measure}_level")
    weight = F.count("*").over(user_window) - 1 + PRIOR_DAYS
    user_mean = (F.sum(deviation).over(user_window) - deviation) / weight
    sum_squares = (
        F.sum(deviation**2).over(user_window)
        - deviation**2
        + PRIOR_DAYS * col(f"{measure}_variance")
    )
    # The user mean is itself an estimate, which inflates the predictive variance.
    variance = (sum_squares / weight - user_mean**2) * (1 + 1 / weight)
    return [
        col(f"day_{measure}"),
        expm1(col(f"{measure}_level") + user_mean).alias(f"usual_{measure}"),
        (
            (deviation - user_mean) / sqrt(greatest(variance, lit(MIN_SPREAD**2)))
        ).alias(f"{measure}_excess"),
    ]
