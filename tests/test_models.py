"""ML jobs: accuracy on held-out data, no data leakage, and valid output on any input."""

import random
from datetime import timedelta

import numpy as np
import pytest

from tallyvault.models import blocking, logistic
from tallyvault.plans import learning
from tallyvault.sources.tables import read_table
from tests.support import assert_same_rows, day, run_sql, fetch_sql_rows, write_tables


def compute_roc_auc(scores, is_positive) -> float:
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def write_modified_tables(
    data_dir, output_dir, transactions="FROM bank_transactions", users="FROM bank_users"
) -> str:
    write_tables(output_dir, bank_transactions=fetch_sql_rows(transactions, data_dir))
    return write_tables(output_dir, bank_users=fetch_sql_rows(users, data_dir))


def test_blocking_model_auc_and_calibration_on_holdout_months(
    spark, medium_dir, tmp_path
):
    scored = (
        learning.predict_blocked(spark, medium_dir, str(tmp_path))
        .dropna(subset="is_blocked")
        .toPandas()
    )
    assert compute_roc_auc(scored.score, scored.is_blocked) >= 0.75
    assert scored.score.mean() == pytest.approx(scored.is_blocked.mean(), abs=0.02)
    assert (tmp_path / "blocking_model" / "metadata").exists()


def test_blocking_scores_do_not_leak_holdout_labels_or_future_rows(
    spark, small_dir, tmp_path
):
    def get_april_scores(data_dir):
        april_df = learning.predict_blocked(spark, data_dir).where(
            "date < '2024-05-01'"
        )
        return sorted(row.score for row in april_df.collect())

    flip_and_truncate_sql = """
        SELECT * REPLACE (if(date >= '2024-04-01', NOT is_blocked, is_blocked) AS is_blocked)
        FROM bank_transactions WHERE date < '2024-05-01'"""
    assert get_april_scores(
        write_modified_tables(small_dir, tmp_path, flip_and_truncate_sql)
    ) == pytest.approx(get_april_scores(small_dir))


def test_every_holdout_row_gets_a_blocking_score(spark, any_dir):
    scored_df = (
        learning.predict_blocked(spark, any_dir)
        .where("score BETWEEN 0 AND 1")
        .drop("score")
    )
    assert_same_rows(
        scored_df,
        fetch_sql_rows("FROM bank_transactions WHERE date >= '2024-04-01'", any_dir),
    )


def test_training_converges_or_logs_a_warning(spark, small_dir, monkeypatch, caplog):
    transactions_df = read_table(spark, small_dir, "bank_transactions")
    *_, previous_loss, final_loss = blocking.train_blocking_model(
        transactions_df, day("2024-04-01")
    ).summary.objectiveHistory
    assert (
        final_loss == pytest.approx(previous_loss, rel=1e-6)
        and "not converged" not in caplog.text
    )
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    blocking.train_blocking_model(transactions_df, day("2024-04-01"))
    assert "not converged" in caplog.text


def test_inactivity_scores_identify_inactive_users(spark, medium_dir):
    scored = learning.predict_inactive_users(spark, medium_dir).dropna().toPandas()
    assert compute_roc_auc(scored.score, ~scored.is_active) >= 0.7


def test_inactivity_score_does_not_leak_users_own_label(spark, small_dir, tmp_path):
    before = {
        row.user_id: row.score
        for row in learning.predict_inactive_users(spark, small_dir).dropna().collect()
    }
    user = min(before)
    flip_label_sql = f"SELECT user_id, if(user_id = '{user}', NOT is_active, is_active) FROM bank_users"
    scores_df = learning.predict_inactive_users(
        spark, write_modified_tables(small_dir, tmp_path, users=flip_label_sql)
    )
    after = {row.user_id: row.score for row in scores_df.dropna().collect()}
    assert after[user] == pytest.approx(before[user]) and after != pytest.approx(before)


def test_every_user_gets_an_inactivity_score(spark, any_dir):
    scored_df = (
        learning.predict_inactive_users(spark, any_dir)
        .where("score BETWEEN 0 AND 1")
        .drop("score")
    )
    users_sql = "SELECT user_id, bool_or(is_active) FROM bank_users WHERE user_id IS NOT NULL GROUP BY 1"
    assert_same_rows(scored_df, fetch_sql_rows(users_sql, any_dir))


def test_forecast_beats_naive_baseline_without_leaking_target_week(
    spark, medium_dir, tmp_path
):
    result = (
        learning.forecast_weekly_count(spark, medium_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    msle = np.log1p(result).sub(np.log1p(result.actual_count), axis=0).pow(2).mean()
    assert msle.forecast <= 0.75 * msle.last_week
    truncated_dir = write_modified_tables(
        medium_dir, tmp_path, "FROM bank_transactions WHERE date < '2024-06-24'"
    )
    truncated_result = (
        learning.forecast_weekly_count(spark, truncated_dir)
        .toPandas()
        .sort_values("user_id")
    )
    assert list(truncated_result.forecast) == pytest.approx(list(result.forecast))


def test_forecast_training_includes_old_weeks(spark, tmp_path):
    def get_other_user_forecast(dir_name: str, old_count: int) -> float:
        counts = {
            (user, week): 1 + (week + len(user)) % 3
            for user in ("ann", "bo")
            for week in range(1, 80)
        }
        rows = [
            (f"t{n}", day("2024-06-24") - timedelta(weeks=week), user, False, 1, 1)
            for (user, week), count in (counts | {("ann", 75): old_count}).items()
            for n in range(count)
        ]
        forecast_df = learning.forecast_weekly_count(
            spark, write_tables(tmp_path / dir_name, bank_transactions=rows)
        )
        return forecast_df.where("user_id = 'bo'").first().forecast

    assert get_other_user_forecast("plain", 1) != pytest.approx(
        get_other_user_forecast("burst", 90), rel=1e-3
    )


def test_every_known_user_gets_a_forecast(spark, any_dir):
    expected_sql = """
        SELECT user_id, count(transaction_id) FILTER (date BETWEEN '2024-06-17' AND '2024-06-23') AS last_week,
               count(transaction_id) FILTER (date BETWEEN '2024-06-24' AND '2024-06-30') AS actual_count
        FROM (SELECT DISTINCT transaction_id, user_id, date FROM bank_transactions WHERE user_id IS NOT NULL)
        GROUP BY 1 HAVING min(date) < '2024-06-24'"""
    result_df = (
        learning.forecast_weekly_count(spark, any_dir)
        .where("forecast BETWEEN 0 AND 1e18")
        .drop("forecast")
    )
    assert_same_rows(result_df, fetch_sql_rows(expected_sql, any_dir))


def compute_segments_and_distances(spark, data_dir):
    """Return the segment assignments, user profiles, and each profile's squared distance to each centroid."""
    transactions_sql = "FROM bank_transactions WHERE user_id IS NOT NULL AND transaction_category_id BETWEEN 0 AND 10"
    user_category_counts = (
        run_sql(transactions_sql, data_dir)
        .to_pandas()
        .value_counts(["user_id", "transaction_category_id"])
    )
    count_matrix = user_category_counts.unstack(fill_value=0)
    result = learning.user_segments(spark, data_dir).toPandas().set_index("user_id")
    assert dict(result.row_count) == dict(count_matrix.sum(axis=1))
    profiles = count_matrix.loc[result.index].div(result.row_count, axis=0)
    centroids = profiles.groupby(result.segment_id).mean()
    return (
        result,
        profiles,
        {
            segment: (profiles - centroid).pow(2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        },
    )


def test_segment_distances_use_unweighted_centroids(spark, any_dir):
    result, _, distances = compute_segments_and_distances(spark, any_dir)
    expected = [distances[segment][user] for user, segment in result.segment_id.items()]
    assert list(result.distance) == pytest.approx(expected)


@pytest.mark.parametrize("size", ["small", "medium"])
def test_segments_are_compact_and_converged(spark, request, size):
    result, profiles, distances = compute_segments_and_distances(
        spark, request.getfixturevalue(f"{size}_dir")
    )
    assert set(distances) == set(range(5))
    assert (
        result.distance <= np.min(list(distances.values()), axis=0) + 1e-12
    ).mean() >= 0.97
    assert (
        result.distance.sum()
        <= 0.66 * (profiles - profiles.mean()).pow(2).sum(axis=1).sum()
    )


def test_anomaly_detection_uses_per_user_baselines(spark, tmp_path):
    rng = random.Random(0)
    start_date = day("2024-01-01")
    baselines = {"busy": (20, 50), "rich": (1, 100_000)} | {
        f"plain{n}": (2, 500) for n in range(10)
    }
    injected_anomalies = {("plain0", 40): (25, 40), ("plain1", 60): (1, 100_000)}
    rows = []
    for user, baseline in baselines.items():
        for offset in range(90):
            count, amount = injected_anomalies.get((user, offset), baseline)
            date = start_date + timedelta(days=offset)
            rows += [
                (f"{n}", date, user, False, int(amount * rng.uniform(0.8, 1.2)), 1)
                for n in range(count)
            ]
    anomalies = learning.unusual_user_days(
        spark, write_tables(tmp_path, bank_transactions=rows)
    ).collect()
    reasons = {
        (row.user_id, (row.date - start_date).days): row.reason for row in anomalies
    }
    assert reasons == {("plain0", 40): "count", ("plain1", 60): "amount"}


def test_anomaly_detection_flags_drops_and_inactivity_gaps(spark, tmp_path):
    start_date = day("2024-01-01")
    injected_anomalies = {("user0", 40): (1, 10_000), ("user1", 50): (20, 1)} | {
        ("user2", n): (0, 0) for n in range(20, 30)
    }
    rows = []
    for user, offset in (
        (f"user{index}", offset) for index in range(5) for offset in range(90)
    ):
        count, amount = injected_anomalies.get((user, offset), (20, 500))
        rows += [
            (f"{n}", start_date + timedelta(days=offset), user, False, amount, 1)
            for n in range(count)
        ]
    anomalies = learning.unusual_user_days(
        spark, write_tables(tmp_path, bank_transactions=rows)
    ).collect()
    reasons = {
        (row.user_id, (row.date - start_date).days): row.reason for row in anomalies
    }
    assert reasons == {
        ("user0", 40): "low_count",
        ("user1", 50): "low_amount",
        ("user2", 30): "silence",
    }


def test_anomaly_ranks_are_consecutive(spark, any_dir):
    ranked = (
        learning.unusual_user_days(spark, any_dir, min_score=1.0)
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert all(None not in row and np.isfinite(row.score) for row in ranked)
