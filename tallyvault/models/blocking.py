"""Predict the probability that the bank blocks a transaction. To avoid leakage, features use no flags or later-dated rows."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, zeroifnull

from tallyvault.functions.calendar import DAYS_PER_WEEK
from tallyvault.models import logistic
from tallyvault.operators.user_days import apply_per_user, trailing_sum
from tallyvault.schemas import AMOUNT_COL, CATEGORY_COL, REGULAR_CATEGORIES

BASELINE_DAYS = 8 * DAYS_PER_WEEK

PREDICTORS = [
    "log_amount",
    "has_no_amount",
    "log_last_week",
    "burst",
    *[f"in_category_{category}" for category in REGULAR_CATEGORIES],
]


def with_predictors(transactions: DataFrame) -> DataFrame:
    """Add the non-null `PREDICTORS` columns to every transaction, including duplicates."""
    trailing_counts = {
        "last_week": trailing_sum("cnt_daily", DAYS_PER_WEEK),
        "last_weeks": trailing_sum("cnt_daily", BASELINE_DAYS),
    }
    counts_df = apply_per_user(
        transactions, lambda df, lookback: lookback.add(df, trailing_counts)
    )
    log_last_week = log1p(zeroifnull("last_week"))
    log_baseline_week = log1p(zeroifnull("last_weeks") * DAYS_PER_WEEK / BASELINE_DAYS)
    abs_amount = F.abs(zeroifnull(AMOUNT_COL).cast("double"))
    predictors = [
        log1p(abs_amount),
        abs_amount == 0,
        log_last_week,
        greatest(log_last_week - log_baseline_week, lit(0.0)),
        *[col(CATEGORY_COL).eqNullSafe(category) for category in REGULAR_CATEGORIES],
    ]
    predictor_cols = [
        value.cast("double").alias(name)
        for name, value in zip(PREDICTORS, predictors, strict=True)
    ]
    return counts_df.select(*transactions.columns, *predictor_cols)


def train_blocking_model(
    transactions: DataFrame, before: date
) -> LogisticRegressionModel:
    """Train on the transactions dated earlier than `before` that have a non-null `is_blocked` label."""
    training_df = with_predictors(transactions.filter(col("date") < before)).filter(
        col("is_blocked").isNotNull()
    )
    return logistic.fit(training_df, col("is_blocked"), PREDICTORS)


def score(
    transactions: DataFrame, model: LogisticRegressionModel, since: date
) -> DataFrame:
    """Return the transactions dated on or after `since`, with their probability of being blocked as `score`."""
    recent_df = transactions.filter(
        col("date") >= since - timedelta(days=BASELINE_DAYS)
    )
    features_df = with_predictors(recent_df).filter(col("date") >= since)
    return features_df.select(
        *transactions.columns,
        logistic.predict_probability(model, PREDICTORS).alias("score"),
    )
