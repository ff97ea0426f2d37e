"""Predict the probability that a user is inactive from their transaction history."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    get,
    isnull,
    lit,
    log,
    log1p,
    pmod,
)

from tallyvault.models import logistic
from tallyvault.operators.report import resolve_user_status

RECENT_DAYS = (30, 90)
PREDICTORS = [
    "never_seen",
    "log_rows",
    "log_days_silent",
    "log_rows_missed",
    "blocked_share",
    *[f"log_rows_{days}d" for days in RECENT_DAYS],
]


def build_user_features(
    transactions: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Return every user with `is_active` and the `PREDICTORS`, computed from transactions before `as_of`."""
    age_days = datediff(lit(as_of), "date")
    row_count = count("*")
    features_df = (
        transactions.filter(col("date") < as_of)
        .groupBy("user_id")
        .agg(
            log1p(row_count).alias("log_rows"),
            log(F.min(age_days)).alias("log_days_silent"),
            # Expected number of transactions since the user's last one, at their historical rate.
            log1p(row_count * F.min(age_days) / F.max(age_days)).alias(
                "log_rows_missed"
            ),
            (count_if("is_blocked") / (row_count + 1)).alias("blocked_share"),
            *[
                log1p(count_if(age_days <= days)).alias(f"log_rows_{days}d")
                for days in RECENT_DAYS
            ],
        )
    )
    joined_df = resolve_user_status(users).join(features_df, "user_id", "left")
    return joined_df.withColumn("never_seen", isnull("log_rows").cast("double")).fillna(
        0.0, PREDICTORS
    )


def compute_out_of_fold_scores(features_df: DataFrame, n_folds: int) -> DataFrame:
    """Score each user with a model fitted on the other folds, so that their own label cannot leak into the score."""
    if n_folds < 2:
        raise ValueError("cross-fitting needs at least two folds")
    fold = pmod(F.hash("user_id"), lit(n_folds))
    labeled_df = features_df.filter(col("is_active").isNotNull())

    def fit_and_predict(holdout_fold: int) -> Column:
        model = logistic.fit(
            labeled_df.filter(fold != holdout_fold), ~col("is_active"), PREDICTORS
        )
        return logistic.predict_probability(model, PREDICTORS)

    # Fit the folds concurrently. Each thread inherits its own copy of the caller's job group and tags.
    spark = features_df.sparkSession
    with ThreadPoolExecutor(n_folds) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_and_predict), fold_id)
            for fold_id in range(n_folds)
        ]
    score = get(array(*[future.result() for future in futures]), fold)
    return features_df.select("user_id", "is_active", score.alias("score"))
