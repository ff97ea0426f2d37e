"""Test that merges produce the same tables when the feed is split, reordered, replayed or interrupted."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyvault.incremental.features import FeatureTable
from tallyvault.incremental.transactions import ChangeLog
from tallyvault.operators import history
from tallyvault.plans import features_sql, merges, merges_sql, nightly, nightly_sql
from tallyvault.sources.files import Location
from tallyvault.sources.tables import read_table
from tallyvault.sources.versioned import read_versioned
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    measured,
    rows_of,
    run_with_crashes,
    fetch_sql_rows,
    write_tables,
)

FEED_TABLES = ("transaction_feed", "user_feed", "agreement_feed")
MERGED_FEATURES_SQL = f"WITH {merges_sql.MERGED_CTE} {features_sql.TRAILING_COUNT_TEMPLATE.format(table='merged')}"
REFRESHED_REPORT_SQL = f"SELECT * EXCLUDE (old_sum_amount, old_num_users) FROM ({merges_sql.REFRESH_CATEGORY_REPORT})"


def refreshed_features(spark, data_dir, output_dir):
    merges.refresh_trailing_count(spark, data_dir, output_dir, stored_by="week")
    return FeatureTable(
        Location(spark, output_dir) / "refreshed_features", "week"
    ).read()


def refreshed_report(spark, data_dir, output_dir):
    return merges.refresh_category_report(spark, data_dir, output_dir).drop(
        "old_sum_amount", "old_num_users"
    )


def merged_agreements(spark, data_dir, output_dir):
    return merges.merge_agreement_feed(spark, data_dir, output_dir).drop("sk")


SQL_BY_MERGE_JOB = {
    merges.append_new_transactions: merges_sql.APPEND_NEW_TRANSACTIONS,
    merges.upsert_transactions: merges_sql.UPSERT_TRANSACTIONS,
    merges.upsert_users: merges_sql.UPSERT_USERS,
    merged_agreements: merges_sql.MERGED_AGREEMENT_VERSIONS,
    refreshed_report: REFRESHED_REPORT_SQL,
    refreshed_features: MERGED_FEATURES_SQL,
}
SQL_BY_RESUMABLE_JOB = {
    job: sql for job, sql in SQL_BY_MERGE_JOB.items() if job is not refreshed_report
} | {
    merges.refresh_category_report: merges_sql.REFRESH_CATEGORY_REPORT,
    merges.refresh_trailing_count: merges_sql.REFRESH_TRAILING_COUNT,
    merges.backfill_trailing_count: merges_sql.BACKFILL_TRAILING_COUNT,
    nightly.run_all_jobs: nightly_sql.CORE_JOB_TOTALS,
}


@pytest.mark.parametrize("job", SQL_BY_MERGE_JOB)
def test_overlapping_out_of_order_batches_match_full_feed(
    spark, odd_dir, tmp_path, job
):
    tables = generate_edge_case_tables(seed=0)
    for batch_index in (0, 1):
        feeds = {
            name: [row for n, row in enumerate(tables[name]) if n % 3 != batch_index]
            for name in FEED_TABLES
        }
        result_df = job(
            spark,
            write_tables(tmp_path / f"in{batch_index}", **tables | feeds),
            str(tmp_path / "out"),
        )
    assert_matches_sql(result_df, SQL_BY_MERGE_JOB[job], odd_dir)


@pytest.mark.parametrize("job", SQL_BY_RESUMABLE_JOB)
def test_job_recovers_from_crash_before_each_commit(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    result_df, restarts = run_with_crashes(
        monkeypatch, lambda: job(spark, odd_dir, str(tmp_path))
    )
    assert restarts >= 2
    assert_matches_sql(result_df, SQL_BY_RESUMABLE_JOB[job], odd_dir)


def test_feed_replay_leaves_features_and_surrogate_keys_unchanged(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    merges.refresh_trailing_count(spark, odd_dir, output_dir)
    assert merges.refresh_trailing_count(spark, odd_dir, output_dir).isEmpty()
    first_run_rows = rows_of(merges.merge_agreement_feed(spark, odd_dir, output_dir))
    assert_same_rows(
        merges.merge_agreement_feed(spark, odd_dir, output_dir), first_run_rows
    )


def test_refresh_returns_same_old_and_new_values_after_crash_or_rerun(
    spark, tmp_path, monkeypatch
):
    existing_rows = [
        ("a", day("2024-01-01"), "ann", False, 5, 1),
        ("b", day("2024-01-01"), "ann", False, 7, 2),
    ]
    update_row = (1, datetime(2024, 7, 1), "a", day("2024-01-01"), "ann", False, 6, 3)
    write_tables(
        tmp_path / "in",
        bank_transactions=existing_rows,
        bank_users=[("ann", True)],
        transaction_feed=[update_row],
    )

    def refresh():
        return merges.refresh_category_report(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    expected = [(1, 5, 1, None, 0), (2, 7, 1, 7, 1), (3, None, 0, 6, 1)]
    assert_same_rows(run_with_crashes(monkeypatch, refresh)[0], expected)
    assert_same_rows(refresh(), expected)
    write_tables(
        tmp_path / "in",
        transaction_feed=[(2, datetime(2024, 7, 2), *update_row[2:6], 9, 3)],
    )
    assert_same_rows(refresh(), [(2, 7, 1, 7, 1), (3, 6, 1, 9, 1)])


def test_stored_agreement_history_matches_result_and_has_no_violations(
    spark, odd_dir, tmp_path
):
    result_df = merges.merge_agreement_feed(spark, odd_dir, str(tmp_path))
    stored_df = read_versioned(spark, f"{tmp_path}/merged_agreements")
    assert_same_rows(stored_df, result_df)
    assert history.find_history_violations(stored_df).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        merges.upsert_users,
        merges.merge_agreement_feed,
        merges.append_new_transactions,
        merges.refresh_category_report,
    ],
)
def test_small_feed_writes_few_rows_to_large_table(spark, tmp_path, job):
    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "out").rglob("part-*.parquet")
        )

    start_date = day("2024-01-01")
    received_at = datetime(2024, 7, 1)
    data_dir = write_tables(
        tmp_path / "in",
        bank_users=[(f"user{n}", True) for n in range(5000)],
        bank_transactions=[
            (f"t{n}", start_date, f"user{n}", False, 1, 1) for n in range(5000)
        ],
        dim_dep_agreement=[(n, n, start_date, None, 1, 1, None) for n in range(5000)],
        **dict.fromkeys(FEED_TABLES, []),
    )
    job(spark, data_dir, str(tmp_path / "out"))
    initial_count = count_written_rows()
    write_tables(
        tmp_path / "in",
        user_feed=[(n, received_at, f"user{n}", False, start_date) for n in range(20)],
        transaction_feed=[
            (n, received_at, f"t{n}", start_date, f"user{n}", False, 2, 2)
            for n in range(20)
        ],
        agreement_feed=[
            (n, received_at, n, day("2024-07-01"), 2, 2, None) for n in range(20)
        ],
    )
    job(spark, data_dir, str(tmp_path / "out"))
    assert initial_count >= 5000 and 20 <= count_written_rows() - initial_count <= 120


def test_change_log_returns_merged_transactions(spark, odd_dir, tmp_path, scratch):
    change_log = ChangeLog(
        Location(spark, str(tmp_path)), read_table(spark, odd_dir, "bank_transactions")
    )
    change_log.record(read_table(spark, odd_dir, "transaction_feed"), 1, scratch)
    assert_same_rows(
        change_log.current(),
        [row[:6] for row in fetch_sql_rows(merges_sql.UPSERT_TRANSACTIONS, odd_dir)],
    )


def test_upsert_rewrites_only_changed_date_partitions(spark, tmp_path):
    existing_rows = [
        (transaction_id, day(f"2024-01-0{n}"), "ann", False, 1, 1)
        for n, transaction_id in enumerate("abc", 1)
    ]
    update_row = (1, datetime(2024, 7, 1), "b", day("2024-01-03"), "ann", True, 2, 1)
    data_dir = write_tables(
        tmp_path / "in", bank_transactions=existing_rows, transaction_feed=[]
    )
    files_before = set(
        merges.upsert_transactions(spark, data_dir, str(tmp_path / "out")).inputFiles()
    )
    write_tables(tmp_path / "in", transaction_feed=[update_row])
    result_df = merges.upsert_transactions(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        result_df,
        [
            (*existing_rows[0], "kept"),
            (*existing_rows[2], "kept"),
            (*update_row[2:], "updated"),
        ],
    )
    assert [
        path.split("/")[-2] for path in files_before & set(result_df.inputFiles())
    ] == ["date=2024-01-01"]


def test_date_change_recomputes_old_and_new_windows_for_affected_user_only(
    spark, tmp_path
):
    january = day("2024-01-31")
    february = day("2024-02-01")
    march = day("2024-03-01")
    keys = [("a", january, "ann"), ("b", february, "ann"), ("c", march, "ann")]
    keys += [("d", january, "bo"), ("e", february, "bo")]
    update_row = (1, datetime(2024, 7, 1), "a", day("2024-02-29"), "ann", False, 1, 1)
    write_tables(
        tmp_path / "in",
        bank_transactions=[(*key, False, 1, 1) for key in keys],
        transaction_feed=[update_row],
    )
    changes_df = merges.refresh_trailing_count(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_same_rows(
        changes_df.drop("user_id", "date"),
        [("a", 0, None), ("a", None, 0), ("b", 1, 0), ("c", 0, 1)],
    )
    stored_df = read_versioned(spark, str(tmp_path / "out" / "refreshed_features"))
    assert_same_rows(
        stored_df.select("transaction_id", "total"),
        [("a", 0), ("b", 0), ("c", 1), ("d", 0), ("e", 1)],
    )


def test_backfill_skips_completed_months_and_reprocesses_only_selected_month(
    spark, tmp_path
):
    def backfill(dir_name, dates, **options):
        rows = [
            (f"t{n}", day(date), "ann", False, 1, 1) for n, date in enumerate(dates)
        ]
        data_dir = write_tables(tmp_path / dir_name, bank_transactions=rows)
        summary_df = merges.backfill_trailing_count(
            spark, data_dir, str(tmp_path / "out"), **options
        )
        return {
            row.month_start.month: (row.row_count, row.sum_total)
            for row in summary_df.collect()
        }

    february_range = {"first_month": day("2024-02-10"), "last_month": day("2024-02-10")}
    dates = ["2024-01-25", "2024-02-01", "2024-02-29", "2024-03-07"]
    assert backfill("part", dates, **february_range) == {2: (2, 1)}
    assert backfill("doubled", dates * 2) == {1: (2, 0), 2: (2, 1), 3: (2, 4)}
    assert backfill("tripled", dates * 3, redo=True, **february_range) == {
        1: (2, 0),
        2: (6, 9),
        3: (2, 4),
    }
    assert backfill("emptied", [], redo=True, **february_range) == {
        1: (2, 0),
        3: (2, 4),
    }


def test_backfill_does_not_rescan_multi_month_file_for_each_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merges, "MONTHS_PER_COPY", 5, raising=False)
    rows = [
        (f"t{n}", day(f"2024-0{n % 6 + 1}-{n % 29 + 1:02}"), f"u{n % 7}", False, 1, 1)
        for n in range(3_000)
    ]
    # Synthetic edge cases: duplicates, an ID on both sides of a month boundary, and rows with a null ID, user or date.
    boundary_rows = [
        ("x", day(date), "ann", False, 1, 1)
        for date in ("2024-01-24", "2024-01-25", "2024-02-01") * 2
    ]
    null_key_rows = [
        (None, day("2024-02-01"), "ann"),
        ("y", day("2024-09-01"), None),
        ("z", None, "ann"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        bank_transactions=rows
        + boundary_rows
        + [(*row, None, 1, 1) for row in null_key_rows],
    )
    with measured(spark) as metrics:
        summary_df = merges.backfill_trailing_count(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_matches_sql(summary_df, merges_sql.BACKFILL_TRAILING_COUNT, data_dir)
    assert metrics["rows_read"] < 10 * len(rows)


def test_backfill_skips_copy_when_files_are_already_split_by_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merges, "_copy_by_month", None, raising=False)
    for month in range(1, 5):
        data_dir = write_tables(
            tmp_path,
            bank_transactions=[("a", day(f"2024-0{month}-28"), "ann", False, 1, 1)],
        )
    assert_matches_sql(
        merges.backfill_trailing_count(spark, data_dir),
        merges_sql.BACKFILL_TRAILING_COUNT,
        data_dir,
    )
