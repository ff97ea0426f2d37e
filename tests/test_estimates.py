"""Test that estimates stay within their error bounds, even on inputs far larger than their sketches."""

from collections import defaultdict

import pytest

from tallyvault.operators import sketches
from tallyvault.plans import estimates
from tallyvault.plans.report_sql import CATEGORY_REPORT, REPORTABLE_TRANSACTIONS
from tallyvault.sources.tables import read_table
from tests.support import assert_same_rows, rows_of, fetch_sql_rows

LARGE_USER_COUNT = 150_000


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables with a few heavy hitters among many low-volume users; 20% of users are inactive."""
    tables_dir = tmp_path_factory.mktemp("large")
    spark.range(400_000).selectExpr(
        "cast(id AS string) AS transaction_id",
        "date_add(DATE '2024-01-01', pmod(hash(id, 1), 45)) AS date",
        f"cast(if(id % 10 = 0, floor(log2(id + 1)), pmod(hash(id, 2), {LARGE_USER_COUNT})) AS string) AS user_id",
        "id % 7 = 0 AS is_blocked",
        "hash(id, 3) AS transaction_amount",
        "pmod(hash(id, 4), 2) AS transaction_category_id",
    ).write.parquet(str(tables_dir / "bank_transactions.parquet"))
    users_df = spark.range(LARGE_USER_COUNT).selectExpr(
        "cast(id AS string) AS user_id", "id % 5 > 0 AS is_active"
    )
    users_df.write.parquet(str(tables_dir / "bank_users.parquet"))
    return str(tables_dir)


@pytest.fixture(params=["medium", "odd", "empty", "large"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_report_has_exact_sums_and_user_counts_within_tolerance(spark, data_dir):
    exact = {
        category: (amount, num_users)
        for category, amount, num_users, _ in fetch_sql_rows(CATEGORY_REPORT, data_dir)
    }
    estimated = rows_of(estimates.approx_category_report(spark, data_dir))
    assert len(estimated) == len(exact)
    for category, amount, num_users in estimated:
        assert (amount, num_users) == (
            exact[category][0],
            pytest.approx(exact[category][1], rel=0.03),
        )


def test_user_estimate_is_unaffected_by_duplicates_and_partitioning(spark, large_dir):
    transactions_df = read_table(spark, large_dir, "bank_transactions")
    baseline_df, duplicated_df = (
        sketches.build_approx_report(df).drop("sum_amount")
        for df in (transactions_df.coalesce(1), transactions_df.union(transactions_df))
    )
    assert_same_rows(baseline_df, duplicated_df)


def test_trailing_user_counts_are_within_tolerance_and_zero_for_empty_windows(
    spark, data_dir
):
    exact_sql = """
        WITH seen AS (SELECT DISTINCT user_id, date FROM bank_transactions WHERE user_id NOT NULL AND date NOT NULL)
        SELECT own.date, count(DISTINCT user_id) FILTER (own.date - seen.date <= 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT date FROM seen) own LEFT JOIN seen ON seen.date BETWEEN own.date - 30 AND own.date - 1
        GROUP BY 1"""
    expected = {
        date: pytest.approx(counts, rel=0.03)
        for date, *counts in fetch_sql_rows(exact_sql, data_dir)
    }
    assert {
        date: counts
        for date, *counts in rows_of(estimates.approx_trailing_users(spark, data_dir))
    } == expected


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    amounts_by_category = defaultdict(list)
    sorted_amounts_sql = f"{REPORTABLE_TRANSACTIONS} WHERE transaction_amount NOT NULL ORDER BY transaction_amount"
    for *_, amount, category in fetch_sql_rows(sorted_amounts_sql, data_dir):
        amounts_by_category[category].append(amount)
    estimated = rows_of(estimates.approx_amount_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimated} == {
        category: len(values) for category, values in amounts_by_category.items()
    }
    for category, count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, amount in enumerate(amounts_by_category[category], 1)
                if amount == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_heavy_users_include_all_heavy_hitters_and_exclude_low_volume_users(
    spark, data_dir
):
    user_counts_sql = "SELECT user_id, count(*) FROM bank_transactions WHERE user_id NOT NULL GROUP BY 1"
    exact_counts = dict(fetch_sql_rows(user_counts_sql, data_dir))
    total = sum(exact_counts.values())
    heavy_hitters = rows_of(estimates.approx_heavy_users(spark, data_dir))
    assert {user for user, count in exact_counts.items() if count >= 0.005 * total} <= {
        user for user, _, _ in heavy_hitters
    }
    for user, count, reported_total in heavy_hitters:
        assert reported_total == total and exact_counts[user] >= 0.0025 * total >= abs(
            count - exact_counts[user]
        )


def test_active_user_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    active_users = {
        user
        for (user,) in fetch_sql_rows(
            "SELECT user_id FROM bank_users WHERE is_active", data_dir
        )
    } - {None}
    unblocked_sql = "SELECT user_id, count(*) FROM bank_transactions WHERE NOT is_blocked AND user_id NOT NULL GROUP BY 1"
    candidates = dict(fetch_sql_rows(unblocked_sql, data_dir))
    matches = dict(
        rows_of(estimates.approx_active_user_filter(spark, data_dir, str(tmp_path)))
    )
    assert (
        matches.items() <= candidates.items()
        and candidates.keys() & active_users <= matches.keys()
    )
    assert len(matches.keys() - active_users) <= max(
        2, 0.005 * len(candidates.keys() - active_users)
    )
    stored_bytes = sum(
        path.stat().st_size for path in (tmp_path / "active_user_filter").iterdir()
    )
    assert stored_bytes <= 3 * len(active_users) + 40_000
