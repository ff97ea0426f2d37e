"""Tests for quarantine tables, job parameters and data quality checks."""

import pyarrow.parquet as pq
import pytest

from tallyvault.errors import DataQualityError
from tallyvault.plans import features, features_sql, history, history_sql, merges
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    run_sql,
    write_tables,
)

EARLIER_DATE = "2019-02-28"
NULL_KEY_FILTER = "WHERE agrmnt_id IS NULL OR actual_from_dt IS NULL"


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            merges.upsert_transactions,
            "messages_without_id",
            "FROM transaction_feed WHERE transaction_id IS NULL",
        ),
        (
            merges.upsert_users,
            "unusable_status_messages",
            "FROM user_feed WHERE user_id IS NULL OR is_active IS NULL OR changed_on IS NULL",
        ),
        (
            merges.merge_agreement_feed,
            "unplaced_states",
            f"FROM (FROM dim_dep_agreement UNION ALL BY NAME FROM agreement_feed) {NULL_KEY_FILTER}",
        ),
        (
            history.smooth_history,
            "unplaced_versions",
            f"FROM dim_dep_agreement {NULL_KEY_FILTER}",
        ),
    ],
)
def test_invalid_rows_are_quarantined(spark, odd_dir, tmp_path, job, table, sql):
    job(spark, odd_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / table))
    assert not quarantined_df.isEmpty()
    assert_matches_sql(quarantined_df, sql, odd_dir)


@pytest.mark.parametrize(
    "job, options, sql, default, changed",
    [
        (
            history.agreements_as_of,
            {"day": day(EARLIER_DATE)},
            history_sql.AGREEMENTS_AS_OF,
            "2023-12-31",
            EARLIER_DATE,
        ),
        (
            features.trailing_count,
            {"days": 3},
            features_sql.TRAILING_COUNT,
            "AND 7",
            "AND 3",
        ),
        (
            features.trailing_distinct_count,
            {"days": 30},
            features_sql.TRAILING_DISTINCT_COUNT,
            "AND 7",
            "AND 30",
        ),
        (
            features.trailing_window_days,
            {"days": 1},
            features_sql.TRAILING_WINDOW_DAYS,
            "AND 7",
            "AND 1",
        ),
        (
            features.trailing_count_by_range_join,
            {"days": 2},
            features_sql.TRAILING_COUNT_BY_RANGE_JOIN,
            "AND 7",
            "AND 2",
        ),
    ],
)
def test_job_matches_reference_sql_with_overridden_parameter(
    spark, small_dir, job, options, sql, default, changed
):
    assert default in sql
    assert_matches_sql(
        job(spark, small_dir, **options), sql.replace(default, changed), small_dir
    )


def test_feature_check_reports_incorrect_missing_duplicate_and_extra_rows(
    spark, tmp_path
):
    rows = [
        (transaction_id, day(f"2024-01-0{n}"), "ann", False, 1, 1)
        for n, transaction_id in enumerate("abcd", 1)
    ]
    data_dir = write_tables(tmp_path / "in", bank_transactions=rows)
    output_dir = tmp_path / "out"
    # Inject synthetic corruption into the stored feature table.
    corruption_sql = f"""
        WITH good AS ({features_sql.TRAILING_COUNT})
        SELECT * REPLACE (if(transaction_id = 'b', 9, total) AS total) FROM good WHERE transaction_id <> 'c'
        UNION ALL SELECT * REPLACE (unnest(['d', 'e']) AS transaction_id) FROM good WHERE transaction_id = 'd'"""
    (output_dir / "trailing_count").mkdir(parents=True)
    pq.write_table(
        run_sql(corruption_sql, data_dir),
        output_dir / "trailing_count" / "part-0.parquet",
    )
    with pytest.raises(DataQualityError, match="FAIL on 4 rows"):
        features.trailing_count_by_range_join(
            spark, data_dir, str(output_dir), enforce=True
        )
    mismatches_df = spark.read.parquet(str(output_dir / "feature_check")).select(
        "transaction_id", "total", "stored_rows"
    )
    assert_same_rows(
        mismatches_df, [("b", 1, 1), ("c", 2, 0), ("d", 3, 2), ("e", None, 1)]
    )
