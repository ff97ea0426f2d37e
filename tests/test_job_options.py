"""Test jobs with non-default option values."""

import pytest
from pyspark.sql import functions as F

from tallyvault.plans import (
    csv_jobs,
    estimates,
    features,
    history,
    history_sql,
    learning,
    quality,
    report,
    report_sql,
)
from tallyvault.streaming import alerts, transactions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    rows_of,
    fetch_sql_rows,
    uid,
    write_tables,
)


@pytest.fixture(scope="module")
def january(tmp_path_factory) -> str:
    """Write transactions for Ann on January 1, 2 and 5 and Bo on January 4; each amount is ten times the day."""
    user_by_day = {1: "ann", 2: "ann", 4: "bo", 5: "ann"}
    rows = [
        (f"t{n}", day(f"2024-01-0{n}"), user, False, 10 * n, 1)
        for n, user in user_by_day.items()
    ]
    users = [("ann", True), ("bo", True)]
    return write_tables(
        tmp_path_factory.mktemp("january"), bank_transactions=rows, bank_users=users
    )


@pytest.mark.parametrize(
    "job, options, sql, changes",
    [
        (
            report.top_users_by_category,
            {"top": 2},
            report_sql.TOP_USERS_BY_CATEGORY,
            {"<= 10": "<= 2"},
        ),
        (
            report.category_report_by_velocity,
            {"days": 2},
            report_sql.CATEGORY_REPORT_BY_VELOCITY,
            {"AND 7": "AND 2"},
        ),
        (
            report.category_report_trailing_week,
            {"days": 5},
            report_sql.CATEGORY_REPORT_TRAILING_WEEK,
            {", 6, 7]": "]"},
        ),
        (
            history.product_month_end_report,
            {"first_month": day("2020-02-01"), "last_month": day("2020-04-01")},
            history_sql.PRODUCT_MONTH_END_REPORT,
            {"2015-01-01": "2020-02-01", "2024-06-01": "2020-04-01"},
        ),
    ],
)
def test_reports_with_custom_options_match_reference_sql(
    spark, small_dir, job, options, sql, changes
):
    for default, replacement in changes.items():
        assert default in sql
        sql = sql.replace(default, replacement)
    assert_matches_sql(job(spark, small_dir, **options), sql, small_dir)


def test_snapshot_respects_as_of_date_and_lookback_days(spark, january):
    snapshot_df = features.trailing_count_snapshot(
        spark, january, as_of=day("2024-01-05"), days=3
    )
    assert_same_rows(snapshot_df.select("user_id", "total"), [("ann", 1), ("bo", 1)])


def test_shorter_lookback_splits_activity_periods_and_lowers_trailing_counts(
    spark, january
):
    assert [
        features.activity_spells(spark, january, days).count() for days in (2, 3)
    ] == [3, 2]
    max_counts = [
        features.trailing_count_series(spark, january, days)
        .agg(F.max("total"))
        .first()[0]
        for days in (1, 5)
    ]
    assert max_counts == [1, 3]


def test_estimates_accept_custom_percentiles_thresholds_and_window_lengths(
    spark, january
):
    quantiles_df = estimates.approx_amount_quantiles(spark, january, percents=[25, 100])
    assert rows_of(quantiles_df.select("amount_p25", "amount_p100")) == [(10, 50)]
    assert rows_of(estimates.approx_heavy_users(spark, january, share=0.6)) == [
        ("ann", 3, 4)
    ]
    user_counts_df = estimates.approx_trailing_users(
        spark, january, lengths=[1, 3]
    ).orderBy("date")
    assert rows_of(user_counts_df.select("approx_users_1d", "approx_users_3d")) == [
        (0, 0),
        (1, 1),
        (0, 1),
        (1, 2),
    ]


def test_segment_count_is_configurable(spark, small_dir):
    assert_same_rows(
        learning.user_segments(spark, small_dir, 2).select("segment_id").distinct(),
        [(0,), (1,)],
    )


def test_forecast_respects_week_start(spark, january):
    forecast_df = learning.forecast_weekly_count(
        spark, january, week_start=day("2024-01-05")
    )
    assert_same_rows(forecast_df.drop("forecast"), [("ann", 2, 1), ("bo", 1, 0)])


def test_scoring_respects_start_date(spark, january):
    scored_df = learning.predict_blocked(spark, january, score_from=day("2024-01-04"))
    assert_same_rows(scored_df.select("transaction_id"), [("t4",), ("t5",)])


def test_csv_jobs_accept_headerless_files_with_custom_names(spark, tmp_path):
    (tmp_path / "people.txt").write_text(f"{uid('ann')},1\n")
    (tmp_path / "payments.txt").write_text(
        f"{uid('t')},2024-01-01,{uid('ann')},0,10,3\n"
    )
    transaction_options = {
        "data_dir": str(tmp_path),
        "skip_header": False,
        "transactions_file": "payments.txt",
    }
    all_options = {**transaction_options, "users_file": "people.txt"}
    assert rows_of(csv_jobs.category_report_strict(spark, **all_options)) == [
        (3, 10, 1, 1)
    ]
    assert csv_jobs.load_transactions(spark, **transaction_options).count() == 1
    assert csv_jobs.trailing_count_from_csv(spark, **transaction_options).count() == 1
    assert quality.reject_reasons(spark, **all_options).isEmpty()


def test_daily_counts_respect_allowed_lateness(spark, odd_dir):
    on_time_counts_sql = """
        SELECT user_id, date, count(DISTINCT transaction_id) FROM transaction_feed
        WHERE transaction_id NOT NULL AND user_id NOT NULL AND received_at::DATE - date BETWEEN 0 AND {} GROUP BY ALL"""
    expected = fetch_sql_rows(on_time_counts_sql.format(10), odd_dir)
    assert len(expected) > len(fetch_sql_rows(on_time_counts_sql.format(3), odd_dir))
    assert_same_rows(
        transactions.stream_daily_counts(spark, odd_dir, open_days=10), expected
    )


def test_alert_window_after_deactivation_is_configurable(spark, odd_dir):
    alerts_sql = """
        SELECT DISTINCT spent.feed_id AS transaction_feed_id, status.feed_id AS user_feed_id
        FROM transaction_feed spent JOIN user_feed status USING (user_id)
        WHERE NOT is_blocked AND NOT is_active AND date - changed_on BETWEEN 1 AND {}"""
    expected = fetch_sql_rows(alerts_sql.format(2), odd_dir)
    assert 0 < len(expected) < len(fetch_sql_rows(alerts_sql.format(7), odd_dir))
    alerts_df = alerts.stream_spend_after_deactivation(spark, odd_dir, days=2)
    assert_same_rows(alerts_df.select("transaction_feed_id", "user_feed_id"), expected)
