"""Machine learning jobs that train and apply models on the features."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallyvault.models import anomalies, blocking, forecast, inactivity, segments
from tallyvault.sources.scratch import ScratchSpace, resolve_output_folder
from tallyvault.sources.tables import (
    publish_table,
    publishing,
    read_report_inputs,
    read_table,
)


def predict_blocked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2024, 4, 1),
) -> DataFrame:
    """Train a blocked-transaction classifier on data before `score_from` and score transactions from that date on.

    Saves the model as `blocking_model` and writes the saved model's predictions to `blocking_scores`.
    """
    model_location = resolve_output_folder(spark, output_dir) / "blocking_model"
    transactions = read_table(spark, data_dir, "bank_transactions")
    with publishing(model_location) as path:
        blocking.train_blocking_model(transactions, before=score_from).save(path)
    scored = blocking.score(
        transactions,
        LogisticRegressionModel.load(str(model_location)),
        since=score_from,
    )
    return publish_table(model_location.parent / "blocking_scores", scored)


def predict_inactive_users(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1), folds: int = 3
) -> DataFrame:
    """Compute an inactivity score for each user, to review suspect status flags and impute missing ones."""
    user_features = inactivity.build_user_features(
        *read_report_inputs(spark, data_dir), as_of
    )
    return inactivity.compute_out_of_fold_scores(
        ScratchSpace(spark).store(user_features), folds
    )


def forecast_weekly_count(
    spark: SparkSession, data_dir: str, week_start: date = date(2024, 6, 24)
) -> DataFrame:
    """Forecast each user's transaction count for a week from prior weeks, and return it with the actual count."""
    weekly_counts = forecast.compute_weekly_counts(
        read_table(spark, data_dir, "bank_transactions"), week_start
    )
    return forecast.forecast_week(weekly_counts, ScratchSpace(spark))


def user_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 5
) -> DataFrame:
    """Cluster users into segments by the distribution of their transactions across categories."""
    profiles = segments.build_category_profiles(
        read_table(spark, data_dir, "bank_transactions")
    )
    return segments.assign_segments(ScratchSpace(spark).store(profiles), segment_count)


def unusual_user_days(
    spark: SparkSession, data_dir: str, min_score: float = 3.0
) -> DataFrame:
    """Rank anomalous days for review against each user's baseline transaction counts, amounts and inactivity gaps."""
    scratch = ScratchSpace(spark)
    daily_totals = scratch.store(
        anomalies.day_totals(read_table(spark, data_dir, "bank_transactions"))
    )
    return anomalies.rank_for_review(
        anomalies.score_days(daily_totals), min_score, scratch
    )
