"""Forecast each user's transaction count for a target week, using one regression over all users' past weeks.

The target week is week 0, so past weeks are negative. A week with no transactions from any user is treated as missing
data rather than zero activity, so an outlier date far in the past adds one week instead of thousands.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from tallyvault.functions.calendar import DAYS_PER_WEEK
from tallyvault.models.logistic import assemble_features, linear_predictor
from tallyvault.operators.user_days import apply_to_daily_counts
from tallyvault.sources.scratch import ScratchSpace

# Each predictor uses a user's mean weekly count from one of these week offsets through the previous week.
LOOKBACK_WINDOWS = {
    "week": -1,
    "month": -4,
    "quarter": -13,
    "year": -52,
    "ever": Window.unboundedPreceding,
}
PREDICTORS = [f"log_mean_{name}" for name in LOOKBACK_WINDOWS]


def compute_weekly_counts(transactions: DataFrame, week_start: date) -> DataFrame:
    """Return the transaction `count` per user and active `week`, through week 0, which begins on `week_start`."""
    week = (
        floor(datediff("date", lit(week_start)) / DAYS_PER_WEEK)
        .cast("int")
        .alias("week")
    )
    in_range_df = transactions.filter(
        col("date") < date_add(lit(week_start), DAYS_PER_WEEK)
    )
    return apply_to_daily_counts(
        in_range_df,
        lambda daily: daily.groupBy("user_id", week).agg(
            F.sum("cnt_daily").alias("count")
        ),
    )


def forecast_week(weekly_counts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return `last_week`, `actual_count` and the week 0 `forecast` for each user seen before week 0.

    Every past week after a user's first is a training example. Data from week 0 does not affect the forecast.
    """
    features_df = scratch.store(_with_predictors(scratch.store(weekly_counts)))
    history_df = features_df.filter(col("week") < 0)
    if history_df.isEmpty():
        log_prediction = col(PREDICTORS[0])
    else:
        # Fit on a log scale so that the most active users do not dominate.
        training_df = history_df.select(
            log1p("count").alias("label"), assemble_features(PREDICTORS)
        )
        model = LinearRegression(solver="normal", regParam=1e-4).fit(training_df)
        log_prediction = linear_predictor(
            model.intercept, model.coefficients.toArray(), PREDICTORS
        )
    forecast = expm1(greatest(log_prediction, lit(0.0))).alias("forecast")
    return features_df.filter("week = 0").select(
        "user_id", "last_week", col("count").alias("actual_count"), forecast
    )


def _with_predictors(weekly_counts: DataFrame) -> DataFrame:
    """Build one feature row per user and week after their first. The number of calendar weeks bounds each user's window."""
    weeks = sorted(
        {0, *[week for (week,) in weekly_counts.select("week").distinct().collect()]}
    )
    counts_by_week = map_from_entries(collect_list(struct("week", "count")))
    user_window = Window.partitionBy("user_id").orderBy("week")
    means = [
        zeroifnull(avg("count").over(user_window.rangeBetween(start, -1)))
        for start in LOOKBACK_WINDOWS.values()
    ]
    return (
        weekly_counts.groupBy("user_id")
        .agg(counts_by_week.alias("counts"), F.min("week").alias("first_week"))
        .withColumn("week", explode(lit(weeks)))
        .filter(col("week") >= col("first_week"))
        .select(
            "user_id",
            "first_week",
            "week",
            zeroifnull(try_element_at("counts", col("week"))).alias("count"),
        )
        .withColumns(
            {
                "last_week": means[0].cast("long"),
                **dict(zip(PREDICTORS, map(log1p, means))),
            }
        )
        .filter(col("week") > col("first_week"))
    )
